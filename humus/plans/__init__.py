"""Named jobs over a folder of stored tables, one function (spark, folder) -> DataFrame per report."""
