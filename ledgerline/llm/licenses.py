"""License scans by diagonal voting.

Every run of three words of a document is looked up among the runs of the license
texts. A match votes for a diagonal: the document position minus the license
position. A license that stands in a document word for word puts all its votes on
one diagonal; inserted or missing words shift later votes to diagonals
nearby, which are merged. A span counts if its matches cover enough of the license's
words, and no word in it names another license.
All of it is DataFrame code; only matches are shuffled.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Letters, digits and all characters beyond ASCII, after lower-casing.
TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
RUN = 3
#: Matches cover at least this share of a notice's words.
LEAST_SHARE = 0.8
WORDS_APART = 4

#: Phrases that name a license; each place counts.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Sentences of license texts and notices, matched in part.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software and associated documentation files the software to deal in the software "
            "without restriction"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this "
                 "file except in compliance with the license"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are "
            "permitted provided that the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the "
            "terms of the gnu general public license as published by the free software foundation"),
    ("gpl", "released under the gnu general public license"),
    ("gpl", "this work is licensed under the gnu general public license version 3"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international "
              "license"),
    ("all-rights-reserved", "all rights reserved"),
]

#: Words that make a notice one of another license when they follow the word given.
OTHER_LICENSES = {
    "gpl": ("gnu", "lesser library affero".split()),
    "apache-2": ("version", ["1"]),
    "mpl-2": ("v", ["1"]),
    "cc-by": ("attribution", "noncommercial non sharealike share noderivatives noderivs no".split()),
}


def ascii_lower(text: Column) -> Column:
    """Lower-case for comparison with ASCII words.

    Two characters beyond ASCII have an ASCII letter as lower case; they are
    replaced first, so that only A-Z turn into a-z.
    """
    for letter in ("K", "İ"):
        text = F.replace(text, F.lit(letter), F.lit(""))
    return F.lower(text)


def _templates(docs: DataFrame) -> DataFrame:
    """The runs of all license texts: a few hundred rows."""
    rows = [("", 0, 0, "", False, 1, False)]
    texts = [(label, text, True) for label, text in PHRASES.items()]
    texts += [(label, text, False) for label, text in NOTICES]
    for number, (label, text, phrase) in enumerate(texts, 1):
        words = re.findall(TERM, text)
        runs = [" ".join(words[i:i + RUN]) for i in range(len(words) - RUN + 1)]
        rows += [(run, number, i, label, phrase, len(runs), False) for i, run in enumerate(runs)]
        before, others = OTHER_LICENSES.get(label, ("", []))
        rows += [(f"{words[i - 1]} {before} {other}", number, i - 1, label, phrase, len(runs), True)
                 for i in range(1, len(words)) if words[i] == before for other in others]
    table = docs.sparkSession.createDataFrame(
        rows, "known string, template int, place int, label string, phrase boolean, runs int, "
        "other boolean")
    return table.withColumn("known_hash", F.xxhash64("known"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The licenses each document names or quotes.

    ``n_words``; ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` for
    the places of the short phrases; ``labels`` adds notices found in part;
    ``score`` is the largest share of a license text's words that a document holds. Labels
    are distinct, sorted and joined by commas. A null text is empty. Repeated rows
    give repeated results.
    """
    words = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.xxhash64(text).alias("version"),
        F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text), F.lit(""))), F.lit(f"({TERM})"))
        .alias("words"))
    word, count = (lambda i: F.get("words", i)), F.size("words")
    starts = F.when(count >= RUN, F.sequence(F.lit(0), count - RUN)).otherwise(
        F.array().cast("array<int>"))
    runs = F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.concat_ws(" ", *[word(i + j) for j in range(RUN)]).alias("run")))
    # One empty run per document always matches and carries its number of words.
    every = F.concat(runs, F.array(F.struct(count.alias("at"), F.lit("").alias("run"))))
    found = (words.select("doc_id", "version", F.explode(every).alias("r"))
             .select("doc_id", "version", "r.at", "r.run", F.xxhash64("r.run").alias("hash"))
             .join(F.broadcast(_templates(docs)),
                   (F.col("hash") == F.col("known_hash")) & (F.col("run") == F.col("known"))))
    license_text = ["doc_id", "version", "template", "label", "phrase", "runs"]
    votes = (found.groupBy(*license_text, (F.col("at") - F.col("place")).alias("diagonal"))
             .agg(F.count("*").alias("votes"), F.max("other").alias("other"),
                  F.collect_set(F.when(~F.col("other"), F.col("place"))).alias("places")))

    # Diagonals a few words apart belong to one span. Two runs in the wrong order are further apart.
    along = Window.partitionBy("doc_id", "version", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > WORDS_APART
    spans = (votes.withColumn("apart", F.coalesce(apart, F.lit(False)).cast("int"))
             .withColumn("span", F.sum("apart").over(along)).groupBy(*license_text, "span")
             .agg(F.size(F.array_distinct(F.flatten(F.transform(
                 F.flatten(F.collect_list("places")), lambda i: F.sequence(i, i + RUN - 1)))))
                  .alias("held"), F.max("other").alias("other"),
                  F.sum("votes").alias("votes"), F.min("diagonal").alias("words"),
                  F.collect_list(F.when(F.size("places") == F.col("runs"), F.col("diagonal")))
                  .alias("starts")))
    share = F.when((F.col("template") > 0) & ~F.col("other"),
                   F.col("held") / (F.col("runs") + RUN - 1)).otherwise(0.0)
    named = F.when(F.col("phrase") & (F.size("starts") > 0), F.col("label"))
    quoted = F.when((F.col("template") > 0) & ~F.col("phrase") & (share >= LEAST_SHARE),
                    F.col("label"))
    places = F.when(F.col("phrase"), F.size("starts")).otherwise(0)

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    report = spans.groupBy("doc_id", "version").agg(
        F.max(F.when(F.col("template") == 0, F.col("words"))).cast("long").alias("n_words"),
        F.max(F.when(F.col("template") == 0, F.col("votes"))).cast("int").alias("rows"),
        F.sum(places).cast("long").alias("n_base"),
        F.min(F.when(F.col("phrase"), F.array_min("starts"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("phrase"), F.array_max("starts"))).cast("long").alias("last_word"),
        joined(F.collect_set(named)).alias("base_labels"),
        joined(F.concat(F.collect_set(named), F.collect_set(quoted))).alias("labels"),
        F.max(share).alias("score"))
    return (report.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("rows"))))
            .drop("version", "rows", "copy"))
