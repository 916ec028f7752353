"""Export tables and files for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castmill.jobs.load import stage_pages
from castmill.model import ENTITIES, GOLD_BY_YEAR, Entity
from castmill.operators.frames import with_tags, union_all
from castmill.operators.pages import inspect_pages, filter_by_entity
from castmill.operators.silver import Silver
from castmill.operators.views import CHARACTER_EPISODE_LOCATION
from castmill.runtime import map_concurrently
from castmill.sources.files import CSV, JSON_LINES, FileSet
from castmill.sources.warehouse import Warehouse
from castmill.storage import exists, qualify_path

# Folders created by this process. Only these may be overwritten.
_OWN_FOLDERS: set[str] = set()

# Spark's placeholder for a null value in a partition path.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

EPISODE_DOCUMENT_SCHEMA = (
    "episode_id bigint, episode_name string, air_date date, "
    "`cast` array<struct<character_id: bigint, character_name: string>>"
)


def write_all_years(warehouse: Warehouse, silver: Silver) -> DataFrame:
    """Write the widest gold view as a catalog table partitioned by ``air_year``, and return it.

    Rows without an air date go in the null partition.
    """
    _write_new_version(warehouse, _rebalance_by_year(_with_air_year(silver)))
    return warehouse.spark.table(warehouse.catalog_name(GOLD_BY_YEAR))


def overwrite_year_partition(
    warehouse: Warehouse, silver: Silver, year: int | None
) -> DataFrame:
    """Overwrite one year's partition (the null partition for None) and return the table.

    Other partitions are unchanged. Castmill never deletes files from an earlier run, so a table
    written by another process is copied to a new version instead of being modified in place.
    """
    table_name = warehouse.attach(GOLD_BY_YEAR)
    is_target_year = F.col("air_year").eqNullSafe(year)
    year_df = _rebalance_by_year(_with_air_year(silver).filter(is_target_year))
    table_path = warehouse.folder(GOLD_BY_YEAR.layer, GOLD_BY_YEAR.name).latest_path()
    if table_path in _OWN_FOLDERS:
        # INSERT OVERWRITE fails on an empty null partition, so write directly to the partition path.
        partition_path = (
            f"{table_path}/air_year={_NULL_PARTITION if year is None else int(year)}"
        )
        year_df.drop("air_year").write.parquet(partition_path, "overwrite")
        warehouse.spark.catalog.recoverPartitions(table_name)
    else:
        _write_new_version(
            warehouse,
            warehouse.read(GOLD_BY_YEAR).filter(~is_target_year).union(year_df),
        )
    return warehouse.spark.table(table_name)


def publish_entity_files(
    warehouse: Warehouse, pages: DataFrame, output_dir: str
) -> DataFrame:
    """Publish each entity's ready pages as ``<entity>.json`` and their rows as ``<entity>.csv``.

    Both are folders of part files in standard formats: JSON Lines with one document per line, and
    CSV with a header. Returns the document and record counts read back from each ``path``. Paths
    published by this process are overwritten; any other existing path raises ``FileExistsError``
    before anything is written.
    """
    spark = warehouse.spark
    output_dir = qualify_path(spark, str(output_dir))
    paths = {
        f"{output_dir}/{entity.name}.{ext}"
        for entity in ENTITIES
        for ext in ("json", "csv")
    }
    for path in paths - _OWN_FOLDERS:
        if exists(spark, path):
            raise FileExistsError(
                f"{path} is not from this run. Remove it, or publish elsewhere."
            )
    _OWN_FOLDERS.update(paths)

    def publish_entity(entity: Entity) -> DataFrame:
        json_path = f"{output_dir}/{entity.name}.json"
        csv_path = f"{output_dir}/{entity.name}.csv"
        entity_pages = filter_by_entity(pages, entity).select("url", "endpoint", "body")
        ready_pages = inspect_pages(entity_pages).filter("state = 'ready'")
        # Line breaks in valid JSON are always whitespace, so they are safe to replace.
        json_lines = ready_pages.select(F.regexp_replace("body", r"[\r\n]\s*+", " "))
        json_lines.write.mode("overwrite").text(json_path)
        staged_df = stage_pages(warehouse, entity, ready_pages)
        staged_df.write.save(csv_path, CSV.name, "overwrite", **CSV.write_options)

        json_counts = inspect_pages(spark.read.text(json_path).toDF("body")).agg(
            F.count("*").alias("document_count"),
            F.zeroifnull(F.sum("record_count")).alias("record_count"),
        )
        csv_df = spark.read.load(
            csv_path, CSV.name, staged_df.schema, **CSV.read_options
        )
        csv_counts = csv_df.agg(F.count("*").alias("record_count"))
        return union_all(
            with_tags(counts, path=f"{entity.name}.{ext}", endpoint=entity.name)
            for ext, counts in (("json", json_counts), ("csv", csv_counts))
        )

    return union_all(map_concurrently(spark, publish_entity, ENTITIES))


def episode_documents(silver: Silver) -> DataFrame:
    """Return one nested row per episode, with a ``cast`` array sorted by character ID.

    The document format needs the full cast in one row; the source also stores it in one record.
    """
    cast_member = F.struct("character_id", "character_name")
    sorted_cast = F.sort_array(F.collect_list(cast_member))
    casts = silver.casts.groupBy("episode_id").agg(sorted_cast.alias("cast"))
    return silver.episodes.join(casts, "episode_id", "left").select(
        "episode_id",
        "episode_name",
        "air_date",
        F.coalesce("cast", F.array()).alias("cast"),
    )


def export_documents(warehouse: Warehouse, silver: Silver) -> DataFrame:
    """Overwrite the JSON Lines export of `episode_documents` and return the rows read back."""
    path = warehouse.path("export", "episode_documents")
    files = FileSet(warehouse.spark, path, JSON_LINES, EPISODE_DOCUMENT_SCHEMA)
    files.overwrite(episode_documents(silver))
    return files.read()


def _write_new_version(warehouse: Warehouse, df: DataFrame) -> None:
    staged_write = warehouse.draft(GOLD_BY_YEAR, df)
    warehouse.publish(staged_write)
    _OWN_FOLDERS.add(staged_write.version.path)


def _with_air_year(silver: Silver) -> DataFrame:
    return silver.view(CHARACTER_EPISODE_LOCATION).withColumn(
        "air_year", F.year("air_date")
    )


def _rebalance_by_year(df: DataFrame) -> DataFrame:
    """Rebalance so small year partitions get one file each and large ones are split across tasks."""
    return df.hint("rebalance", "air_year")
