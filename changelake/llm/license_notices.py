"""License notices in documents, found by MinHash over overlapping windows and checked exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changelake.llm.common import stored

#: Licenses that are often named by their identifier alone.
IDENTIFIERS = ["Apache-2.0", "MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "AGPL-3.0", "MPL-2.0"]
#: Notes that grant the GNU licenses at the head of a file, with the name and version of the license left out.
GNU_HEADER = ("you can redistribute it and/or modify it under the terms of the GNU {} as published by "
              "the Free Software Foundation, either version {} of the License, or (at your option) any later version")
#: Conditions shared by the BSD licenses.
BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
    "conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution. ")
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"
#: License, family and text of usual notices. Of a family, whose texts are alike, only the best match counts.
NOTICES = [
    ("Apache-2.0", "apache", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "apache", "Licensed under the Apache License 2.0"),
    ("MIT", "mit", "Released under the MIT License"),
    ("MIT", "mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("ISC", "isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("GPL-3.0", "gpl", "licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "gpl", "licensed under the GNU General Public License, version 2"),
    ("GPL-2.0", "gnu header", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", "gnu header", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", "gnu header", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", "gnu header", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", "gnu header", GNU_HEADER.format("Affero General Public License", "3")),
    ("BSD-2-Clause", "bsd", BSD_CONDITIONS + BSD_DISCLAIMER),
    ("BSD-3-Clause", "bsd", BSD_CONDITIONS + "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
     "endorse or promote products derived from this software without specific prior written permission. " + BSD_DISCLAIMER),
    ("MPL-2.0", "mpl", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "cc", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "cc-sa", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "cc-nc", "Licensed under CC BY-NC 4.0"),
    *[(name, f"identifier {name}", f"SPDX-License-Identifier: {name}") for name in IDENTIFIERS],
]
NOTICE_COLUMNS = "license string, family string, notice string"
#: Notices are cut into pieces of up to STEP words. Such a piece lies whole in some window of twice as many. With BANDS
#: bands of one MinHash each, a piece of 3 shingles in a window of 30 is missed 1 time in 800 (0.9 ** 64), a longer one
#: hardly ever, and one of 2 shingles 1 time in 80.
STEP = 16
BANDS = 64
LEAST_CONTAINED = 0.9


def shingles(text: Column) -> Column:
    """Hashes of a text's three-word sequences, over lower-cased runs of a-z and 0-9."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def after(items: Column, n: int) -> Column:
        return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))

    pairs = F.zip_with(hashes, after(hashes, 1), lambda a, b: F.xxhash64(a, b))
    return F.slice(F.zip_with(pairs, after(hashes, 2), lambda a, b: F.xxhash64(a, b)), 1, F.greatest(F.size(hashes) - 2, F.lit(0)))


def bands(grams: Column) -> Column:
    """``(band, least hash)`` for each band's own hash function."""
    return F.transform(F.sequence(F.lit(1), F.lit(BANDS)), lambda k: F.struct(k.alias("band"), F.array_min(F.transform(grams, lambda g: F.xxhash64(g, k))).alias("low")))


def find_licenses(docs: DataFrame, notices: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, licenses)``: the licenses whose notices each document contains, sorted.

    ``notices(license, family, notice)`` are notices of any length from 3 words; shorter ones match nothing. A
    document window that agrees with a piece of a notice in a band is a candidate, of which the shared shingles are
    counted. Over all its pieces, ``LEAST_CONTAINED`` of a notice's shingles must be found, and no notice of its family
    may be found more fully. Texts that share no shingle with any notice are not windowed. Null and empty texts have
    no license; an id given several times gets one row with the licenses of all its texts.
    """
    size = STEP - 2  # shingles of a piece
    whole = notices.select("license", "family", F.xxhash64("notice").alias("notice"), shingles(F.col("notice")).alias("grams")).where(F.size("grams") > 0)
    cuts = F.transform(F.sequence(F.lit(1), F.size("grams"), F.lit(size)), lambda i: F.array_distinct(F.slice("grams", i, size)))
    pieces = whole.select("license", "family", "notice", F.posexplode(cuts).alias("piece", "wanted"))
    known = stored(pieces, "notices")
    total = known.groupBy("notice").agg(F.sum(F.size("wanted")).alias("total"))
    all_wanted = F.array(*[F.lit(g) for r in known.select(F.explode("wanted").alias("g")).distinct().collect() for g in r])
    own = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.explode(F.array(shingles(F.col(f"`{text}`")))).alias("grams"))
    hopeful = stored(own.where(F.arrays_overlap("grams", all_wanted)), "hopeful")
    starts = F.sequence(F.lit(1), F.greatest(F.size("grams"), F.lit(1)), F.lit(STEP))
    windows = hopeful.select("doc_id", F.explode(F.transform(starts, lambda i: F.array_distinct(F.slice("grams", i, 2 * STEP - 2)))).alias("grams"))
    probes = windows.select("doc_id", "grams", F.explode(bands(F.col("grams"))).alias("b"))
    marks = known.select("license", "family", "notice", "piece", "wanted", F.explode(bands(F.col("wanted"))).alias("b"))
    met = (probes.join(marks, "b").groupBy("doc_id", "license", "family", "notice", "piece")
           .agg(F.max(F.size(F.array_intersect("grams", "wanted"))).alias("met")))
    share = (met.groupBy("doc_id", "license", "family", "notice").agg(F.sum("met").alias("met"))
             .join(total, "notice").withColumn("share", F.col("met") / F.col("total")).where(F.col("share") >= LEAST_CONTAINED))
    by_family = share.groupBy("doc_id", "family").agg(F.collect_set(F.struct("share", "license")).alias("all"))
    best = F.filter("all", lambda x: x["share"] == F.array_max("all")["share"])
    found = (by_family.select("doc_id", F.explode(best).alias("best")).groupBy("doc_id")
             .agg(F.array_sort(F.collect_set("best.license")).alias("licenses")).withColumnRenamed("doc_id", "id"))
    ids = docs.select(F.col(f"`{doc_id}`").alias("doc_id")).distinct()
    return ids.join(found, F.col("doc_id").eqNullSafe(F.col("id")), "left").select("doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"))


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The licenses that each document names."""
    notices = spark.createDataFrame(NOTICES, NOTICE_COLUMNS)
    return find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"), notices)
