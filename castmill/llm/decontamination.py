"""Detect benchmark items in documents, even when their numbers, names or units were changed.

Both sides are tokenized, and each number, unit or name becomes a typed placeholder (a slot). Token
windows are joined by hash, both verbatim and as templates. Windows that match at the same offset
form an alignment, whose slots are consistent if each of the item's values is always substituted
with the same value. Only built-in Spark functions are used.

The corpus is scanned once. A Bloom filter drops nearly all of its windows map-side, so little data
is shuffled even if the benchmark is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from castmill.functions.logic import let
from castmill.llm.tables import apply_bloom_filter, materialize_lookup
from castmill.operators.frames import with_tags, union_all
from castmill.runtime import materialize

_TOKEN_PATTERN = r"\p{L}[\p{L}\p{M}]*+|[0-9]++(?:[.,][0-9]++)*+|[%$€£¥]"

# Spelled-out units of length, mass, volume, time and currency. Their -s plurals also match.
_UNIT_WORDS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee degree
""".split()
# Unit symbols, abbreviations and units with irregular plurals.
_OTHER_UNITS = "mm cm km ft mg kg oz ml mph kph inch inches foot feet yen percent % $ € £ ¥".split()
UNITS = frozenset([*_UNIT_WORDS, *(f"{word}s" for word in _UNIT_WORDS), *_OTHER_UNITS])

# Words are represented by their hashes; these sentinel values represent the placeholders.
_NUMBER, _UNIT, _NAME = 1, 2, 3


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_item_tokens: int = 5,
    min_matched_tokens: int = 13,
    min_coverage: float = 0.8,
    min_consistency: float = 0.8,
    stock_items: int = 16,
    condensed: bool = False,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``item_id`` whose ``text`` columns share a token window.

    ``verbatim_tokens`` counts how many of the item's ``item_tokens`` are covered by exact window
    matches, ignoring case and punctuation. ``matched_tokens`` also includes template matches from
    alignments in which at least ``min_consistency`` of the substitutions agree. ``leaked`` is true
    if that count reaches ``min_matched_tokens`` or ``min_coverage`` of the item.

    A template window with more slots than literal words is expanded until it contains half of
    ``width`` in literal words, or the whole item. An item with no literal words would match any
    sequence of numbers or names, so it is only matched verbatim.

    A window found in more than ``stock_items`` items is a stock phrase, such as an instruction. A
    pair that shares only stock phrases is returned only if the item's stock phrases are long enough
    to reach the leak threshold, so no leak is missed. If ``condensed``, a document's pairs that
    share only the same stock phrases are collapsed into one row with the smallest id, and
    ``n_items`` gives the number of items the row represents.

    An item shorter than ``width`` is a single window. Items under ``min_item_tokens`` tokens never
    match, since a match could be coincidental; nor do null or empty texts or documents with a null
    id. Duplicate items, such as those with identical tokens, are reported under their smallest id,
    and documents with the same id are treated as one. Other columns are ignored.
    """
    items = materialize(
        _tokenize_and_normalize(benchmark, "item_id")
        .groupBy("words", "hashes", "template")
        .agg(F.min("item_id").alias("item_id"))
        .withColumn("item_tokens", F.size("words"))
        .filter(F.col("item_tokens") >= min_item_tokens)
        .withColumn("width", F.least("item_tokens", F.lit(width)))
        .withColumn("shares_id", F.count("*").over(Window.partitionBy("item_id")) > 1)
    )
    widths = sorted(
        {width, *(row.width for row in items.select("width").distinct().collect())}
    )
    index = materialize(_build_item_windows(items, width))
    texts = _tokenize_and_normalize(documents.filter("doc_id IS NOT NULL"), "doc_id")
    candidate_windows = materialize(
        apply_bloom_filter(_build_text_windows(texts, widths, index), index, "key")
    )

    leak_threshold = F.least(
        F.lit(min_matched_tokens), min_coverage * F.col("item_tokens")
    )
    pair_keys = ["doc_id", "item_id", "item_tokens"]
    comparison_keys = [*pair_keys, "item", "stands_in"]
    span = F.struct("item_at", "width")
    item_counts = index.groupBy("key").agg(F.count_distinct("item").alias("items"))
    stock_keys = item_counts.filter(F.col("items") > stock_items)
    rare_windows, stock_windows = (
        index.join(stock_keys, "key", how) for how in ("anti", "semi")
    )
    members = materialize(_group_items_by_layout(stock_windows, leak_threshold))
    alignments = (
        _match_windows(candidate_windows, rare_windows, stock_windows, members)
        .groupBy(*comparison_keys, F.col("at") - F.col("item_at"))
        .agg(
            F.collect_set(F.when(F.col("is_verbatim"), span)).alias("verbatim"),
            F.collect_set(span).alias("matched"),
            F.flatten(F.collect_set(_slot_substitutions())).alias("replacements"),
        )
    )
    num_originals = F.size(F.array_distinct("replacements.original"))
    is_consistent = num_originals >= min_consistency * F.size(
        F.array_distinct("replacements.pair")
    )
    valid_spans = F.when(is_consistent, F.col("matched")).otherwise(F.col("verbatim"))
    match_columns = ("verbatim", "matched")
    coverage = materialize(
        alignments.withColumn("matched", valid_spans)
        .groupBy(*comparison_keys)
        .agg(
            *(
                _count_covered_tokens(F.flatten(F.collect_set(name))).alias(name)
                for name in match_columns
            )
        )
    )
    token_counts = (F.max(name).alias(f"{name}_tokens") for name in match_columns)
    leaks = (
        _propagate_to_members(coverage, members, condensed)
        .groupBy(*pair_keys)
        .agg(*token_counts, F.max("n_items").alias("n_items"))
        .withColumn("leaked", F.col("matched_tokens") >= leak_threshold)
    )
    return leaks if condensed else leaks.drop("n_items")


def flag_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and leaked item count (``n_items``).

    ``item_id``, ``matched_tokens`` and ``verbatim_tokens`` describe the largest leak, with ties
    broken by smallest id, and are null if there is none. Rows with a null id are never flagged.
    """
    leak = F.struct("item_id", "matched_tokens", "verbatim_tokens")
    largest_leak = F.min_by(leak, F.struct(-F.col("matched_tokens"), "item_id"))
    leaks = (
        find_leaks(documents, benchmark, condensed=True)
        .filter("leaked")
        .groupBy("doc_id")
        .agg(F.sum("n_items").alias("n_items"), largest_leak.alias("largest"))
    )
    return (
        documents.select("doc_id")
        .join(leaks, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.zeroifnull("n_items").alias("n_items"),
            "largest.*",
        )
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop the rows that `flag_contaminated` flags and return the rest unchanged."""
    leaks = find_leaks(documents, benchmark, condensed=True).filter("leaked")
    contaminated_ids = leaks.select("doc_id").distinct()
    return documents.join(materialize_lookup(contaminated_ids), "doc_id", "anti").to(
        documents.schema
    )


def _tokenize_and_normalize(df: DataFrame, id_column: str) -> DataFrame:
    """Tokenize text into lowercase ``words``, their ``hashes`` and a ``template`` with slots.

    Any word with an uppercase letter is treated as a name, since names often start a sentence.
    """

    def get_placeholder(token: Column, word: Column) -> Column:
        return (
            F.when(F.ascii(word).between(ord("0"), ord("9")), _NUMBER)
            .when(word.isin(*sorted(UNITS)), _UNIT)
            .when(token != word, _NAME)
        )

    tokens = F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(_TOKEN_PATTERN), 0
    )
    slots = F.zip_with("tokens", "words", get_placeholder)
    return (
        df.select(id_column, tokens.alias("tokens"))
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .withColumn("hashes", F.transform("words", lambda word: F.xxhash64(word)))
        .withColumn(
            "template", F.zip_with(slots, "hashes", lambda a, b: F.coalesce(a, b))
        )
        .drop("tokens")
    )


def _explode_positions(texts: DataFrame, min_width: Column) -> DataFrame:
    """Emit one row per token position ``at`` with at least ``min_width`` tokens remaining."""
    last_start = F.size("hashes") - min_width
    return texts.withColumn(
        "at", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )


def _key(tokens_column: str, width: int) -> Column:
    """Hash a fixed-width window into a join key, equal to the hash of its `_slice_window`."""
    return F.xxhash64(
        *(F.get(tokens_column, F.col("at") + offset) for offset in range(width))
    )


def _slice_window(tokens_column: str) -> Column:
    """Return the tokens in the row's window, truncated at the end of the text."""
    return F.slice(tokens_column, F.col("at") + 1, F.col("width"))


def _opening(width: int) -> Column:
    """Hash a template's prefix to 16 bits, keeping the lookup table small enough to broadcast."""
    return F.shiftrightunsigned(_key("template", width), 48).alias("opening")


def _build_text_windows(
    texts: DataFrame, widths: Sequence[int], index: DataFrame
) -> DataFrame:
    """Emit two rows per width and position ``at``: the window's verbatim and template ``key``.

    Expanded templates are generated only where the index has one with the same prefix hash.
    ``values`` holds the word hashes.
    """
    base_width = max(widths)
    widths_by_prefix = (
        index.filter(F.col("width") > base_width)
        .groupBy("opening")
        .agg(F.array_append(F.collect_set("width"), base_width).alias("widths"))
    )
    fixed_keys = F.array(
        *(_key(name, width) for width in widths for name in ("hashes", "template"))
    )
    expanded_keys = F.array(F.xxhash64(_slice_window("template")))
    return (
        _explode_positions(texts, F.lit(min(widths)))
        .select("*", _opening(base_width))
        .join(F.broadcast(widths_by_prefix), "opening", "left")
        .withColumn(
            "width", F.explode(F.coalesce("widths", F.array(F.lit(base_width))))
        )
        .withColumn(
            "key",
            F.explode(
                F.when(F.col("width") == base_width, fixed_keys).otherwise(
                    expanded_keys
                )
            ),
        )
        .select("doc_id", "at", "key", _slice_window("hashes").alias("values"))
    )


def _build_item_windows(items: DataFrame, width: int) -> DataFrame:
    """Build the benchmark index: all verbatim windows, plus template windows that have a slot."""
    literal_positions = F.transform(
        "template", lambda token, at: F.when(~token.isin(_NUMBER, _UNIT, _NAME), at)
    )
    annotated_items = items.withColumns(
        {
            "item": F.xxhash64("hashes", "template"),
            "plain": F.array_compact(literal_positions),
        }
    )
    starts = F.sequence(F.lit(0), F.col("item_tokens") - F.col("width"))
    verbatim = F.transform(
        starts, lambda at: _make_window(at, at + F.col("width"), is_verbatim=True)
    )
    templates = F.transform(starts, _expand_template_window)
    windows = F.when(F.size("plain") > 0, F.array_union(verbatim, templates)).otherwise(
        verbatim
    )
    tokens = F.when(F.col("is_verbatim"), _slice_window("hashes")).otherwise(
        _slice_window("template")
    )
    slots = F.zip_with(
        _slice_window("hashes"),
        _slice_window("template"),
        lambda value, token: F.nullif(value, token),
    )
    item_columns = ["item", "item_id", "item_tokens", "shares_id"]
    return (
        annotated_items.select(*item_columns, "hashes", "template", F.inline(windows))
        .select(
            *(*item_columns, "width", "is_verbatim", F.col("at").alias("item_at")),
            *(slots.alias("slots"), F.xxhash64(tokens).alias("key"), _opening(width)),
        )
        .filter(F.col("is_verbatim") | (F.size(F.array_compact("slots")) > 0))
    )


def _make_window(start: Column, end: Column, is_verbatim: bool) -> Column:
    verbatim_flag = F.lit(is_verbatim).alias("is_verbatim")
    return F.struct(start.alias("at"), (end - start).alias("width"), verbatim_flag)


def _expand_template_window(at: Column) -> Column:
    """Expand a window forwards, then backwards, until it has enough literal (``plain``) words."""
    min_literals = F.ceil(F.col("width") / 2).cast("int")
    literals_before = F.size(F.filter("plain", lambda position: position < at))

    def expand_from(first_index: Column) -> Column:
        end = F.greatest(
            at + F.col("width"), F.get("plain", first_index + min_literals - 1) + 1
        )
        return _make_window(
            F.least(at, F.get("plain", first_index)), end, is_verbatim=False
        )

    max_first_index = F.size("plain") - min_literals
    full_window = _make_window(F.lit(0), F.col("item_tokens"), is_verbatim=False)
    return F.when(
        max_first_index >= 0,
        let(F.least(literals_before, max_first_index), expand_from),
    ).otherwise(full_window)


def _match_windows(
    doc_windows: DataFrame,
    rare_windows: DataFrame,
    stock_windows: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Join document windows to item windows, avoiding join fan-out on stock phrases.

    An item is matched on its rare windows first, and its stock windows are looked up only in the
    matching documents. To detect leaks made up of stock windows alone, one representative item per
    layout is matched and tagged ``stands_in``.
    """
    representatives = stock_windows.join(members.filter("rank = 0"), "item", "semi")
    lookup_windows = union_all(
        [
            with_tags(rare_windows, stands_in=False),
            with_tags(representatives, stands_in=True),
        ]
    )

    values_per_row = F.col("width") + 8
    matches = doc_windows.join(
        materialize_lookup(lookup_windows, values_per_row), "key"
    )
    candidate_pairs = (
        matches.filter("NOT stands_in").select("doc_id", "item", "stands_in").distinct()
    )
    stock_candidates = candidate_pairs.join(
        materialize_lookup(stock_windows, values_per_row), "item"
    )
    return matches.unionByName(stock_candidates.join(doc_windows, ["doc_id", "key"]))


def _group_items_by_layout(
    stock_windows: DataFrame, leak_threshold: Column
) -> DataFrame:
    """Assign a ``layout``, group ``size`` and ``rank`` to items whose stock windows alone can leak.

    A layout records which slots are equal, but not their values or its own offset in the item.
    Items that share an id each get a separate layout, so they can still be counted as one.
    """
    windows = F.col("windows")

    def normalize_window(window: Column, values: Column) -> Column:
        slots = F.transform(window.slots, lambda value: F.array_position(values, value))
        return F.struct(
            window.item_at - windows[0].item_at, window.key, window.is_verbatim, slots
        )

    layout = let(
        F.array_distinct(F.flatten(windows.slots)),
        lambda values: F.transform(
            windows, lambda window: normalize_window(window, values)
        ),
    )
    window_struct = F.struct("item_at", "width", "is_verbatim", "key", "slots")
    group_key = F.struct(
        layout, leak_threshold, F.when(F.col("shares_id"), F.col("item"))
    )
    group_spec = Window.partitionBy("alike")
    ordered_spec = group_spec.orderBy("item_id", "item")
    item_columns = ["item", "item_id", "item_tokens"]
    return (
        stock_windows.groupBy(*item_columns, "shares_id")
        .agg(F.sort_array(F.collect_list(window_struct)).alias("windows"))
        .filter(_count_covered_tokens(windows) >= leak_threshold)
        .select(*item_columns, group_key.alias("alike"))
        .select(
            *item_columns,
            F.first("item").over(ordered_spec).alias("layout"),
            F.count("*").over(group_spec).alias("size"),
            (F.row_number().over(ordered_spec) - 1).alias("rank"),
        )
    )


def _propagate_to_members(
    coverage: DataFrame, members: DataFrame, condensed: bool
) -> DataFrame:
    """Copy each representative's result to items in its layout that were not compared directly."""
    direct_matches = (
        coverage.filter("NOT stands_in")
        .drop("stands_in")
        .withColumn("n_items", F.lit(1))
    )
    layout_matches = coverage.filter("stands_in").select(
        "doc_id", F.col("item").alias("layout"), "verbatim", "matched"
    )
    if condensed:
        direct_ranks = (
            direct_matches.join(members, "item")
            .groupBy("doc_id", "layout")
            .agg(F.collect_set("rank").alias("taken"))
        )
        used_ranks = F.coalesce("taken", F.array())
        first_unused_rank = F.array_min(
            F.array_except(F.sequence(F.lit(0), F.size(used_ranks)), used_ranks)
        )
        propagated = (
            layout_matches.join(direct_ranks, ["doc_id", "layout"], "left")
            .withColumn("rank", first_unused_rank)
            .join(members, ["layout", "rank"])
            .withColumn("n_items", F.col("size") - F.size(used_ranks))
        )
    else:
        pairs = layout_matches.join(members, "layout").join(
            direct_matches, ["doc_id", "item"], "anti"
        )
        propagated = with_tags(pairs, n_items=1)
    return direct_matches.unionByName(propagated.select(*direct_matches.columns))


def _slot_substitutions() -> Column:
    """Return each matched slot's item value and a hash of its (item, document) value pair."""
    pairs = F.zip_with(
        "slots",
        "values",
        lambda old, new: F.struct(
            old.alias("original"), F.xxhash64(old, new).alias("pair")
        ),
    )
    return F.filter(pairs, lambda pair: pair.original.isNotNull())


def _count_covered_tokens(windows: Column) -> Column:
    """Count tokens in the union of windows, whose first fields must be ``item_at``, ``width``."""

    def make_state(token_count: Column, end: Column) -> Column:
        return F.struct(token_count.alias("tokens"), end.alias("end"))

    def merge_window(acc: Column, window: Column) -> Column:
        end = F.greatest(acc.end, window.item_at + window.width)
        return make_state(acc.tokens + end - F.greatest(acc.end, window.item_at), end)

    return F.aggregate(
        F.sort_array(windows), make_state(F.lit(0), F.lit(0)), merge_window
    ).tokens
