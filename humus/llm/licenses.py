"""Licence notices inside documents, found by MinHash bands over overlapping text windows.

A notice is cut into units of up to UNIT five-word shingles. A text window of
twice that size begins every UNIT shingles, so each unit that a text holds lies
whole in one window. BANDS minima make such a window share one with the unit in
all but one of a thousand cases; for notices shorter than a unit a window is a
single shingle, whose only minimum always agrees. The notices found are
verified by the exact share of their shingles in the text. All steps are
DataFrame expressions.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTAINMENT = 0.8
UNIT = 16
BANDS = 16
SEEDS = [(2 * k + 1) << 58 for k in range(-BANDS, BANDS, 2)]  # spread evenly over the hash values

# Short notices and opening passages of common public licences: name and text.
NOTICES = [
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("GPL", "This work is licensed under the GNU General Public License"),
    ("GPL", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("CC-BY", "Licensed under CC BY 4.0"),
    ("CC-BY-SA", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC", "Licensed under CC BY-NC 4.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
]


def with_shingles(df: DataFrame) -> DataFrame:
    """`df` with _shingles: hashes of each five letter or digit words of `text` in lower case; shorter texts have none."""
    words = F.split(F.lower(F.coalesce("text", F.lit(""))), r"[^\p{L}\p{N}]+")
    out = df.withColumn("_hashes", F.transform(F.filter(words, lambda x: x != ""), lambda x: F.xxhash64(x)))
    following = lambda i, k: F.get("_hashes", i + k)
    return out.withColumn("_shingles", F.transform(
        F.slice("_hashes", 1, F.greatest(F.size("_hashes") - 4, F.lit(0))),
        lambda x, i: F.xxhash64(x, following(i, 1), following(i, 2), following(i, 3), following(i, 4)))).drop("_hashes")


def band_values(shingles: str, width: int) -> Column:
    """Of each window of `width` shingles that begins every UNIT shingles, the value nearest to each seed."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles), F.lit(1)), F.lit(UNIT))
    least = lambda at, seed: F.array_min(F.transform(F.slice(shingles, at, width), lambda x: x.bitwiseXOR(F.lit(seed))))
    return F.flatten(F.transform(starts, lambda at: F.array(*[least(at, seed) for seed in SEEDS])))


def _templates(df: DataFrame, notices: list[tuple[str, str]]) -> Column:
    """The notices with their shingles and band values, as one constant."""
    rows = with_shingles(df.sparkSession.createDataFrame(notices, "name string, text string"))
    short = F.size("_shingles") < UNIT
    rows = rows.select("name", F.array_distinct("_shingles").alias("shingles"),
                       F.when(short, F.lit(None)).otherwise(band_values("_shingles", UNIT)).alias("bands"))
    value = json.dumps([{"name": r.name, "shingles": r.shingles, "bands": r.bands or []} for r in rows.collect() if r.shingles])
    return F.from_json(F.lit(value), "array<struct<name string, shingles array<bigint>, bands array<bigint>>>")


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(doc_id, licenses): the sorted names of the licences whose notices a document holds; none gives an empty list.

    `notices` is a short list of (name, text). Null and empty texts hold none.
    """
    templates = _templates(docs, notices)
    found = with_shingles(docs.select("doc_id", "text")).select("doc_id", "_shingles").withColumn(
        "_bands", band_values("_shingles", 2 * UNIT))
    short = F.flatten(F.transform(F.filter(templates, lambda t: F.size(t["bands"]) == 0), lambda t: t["shingles"]))
    # Most texts meet no notice at all. Reading _bands here and below also keeps it a column computed once.
    meets = F.arrays_overlap("_bands", F.flatten(templates["bands"])) | F.arrays_overlap("_shingles", short)
    retrieved = F.when(meets, F.filter(templates, lambda t: F.arrays_overlap("_bands", t["bands"]) | (
        (F.size(t["bands"]) == 0) & F.arrays_overlap("_shingles", t["shingles"])))).otherwise(
        F.filter(templates, lambda t: F.lit(False)))
    verified = F.filter(retrieved, lambda t: F.size(F.array_intersect("_shingles", t["shingles"]))
                        >= CONTAINMENT * F.size(t["shingles"]))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform(verified, lambda t: t["name"]))).alias("licenses"))
