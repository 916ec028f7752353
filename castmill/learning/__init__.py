"""Models trained on the silver tables to impute missing source data and cluster characters."""
