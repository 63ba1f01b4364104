"""License detection by ordered signature rules, in Spark's own functions throughout.

Texts become words joined by single spaces. A document is looked at closely only where it
holds one of the rules' keywords: it is cut into overlapping passages, and only passages with a
rule's keyword are matched with that rule's pattern. Of overlapping detections, one that lies
inside a detection of higher priority (or a longer one of the same priority) is dropped.

Rules, by priority: identifier tags and license web addresses (1), full license names with their
versions (2), names without versions and characteristic clauses (3), generic notices (4).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm.text import documents

# Everything but ASCII letters, digits and non-ASCII characters separates words.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PASSAGE = 60  # words; no pattern matches more than this

# Phrases counted in every document, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# label, keyword, full name, versions: licenses that come in numbered versions.
FAMILIES = [
    ("agpl", "affero", r"(?:gnu )?affero (?:gnu )?general public licen[sc]e", ["3", "1"]),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public licen[sc]e", ["3", "2.1", "2"]),
    ("lgpl", "library", r"(?:gnu )?library general public licen[sc]e", ["2"]),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", ["1.3", "1.2", "1.1"]),
    ("gpl", "general", r"(?:gnu )?general public licen[sc]e", ["3", "2", "1"]),
    ("apache", "apache", r"apache (?:software )?licen[sc]e", ["2.0", "1.1", "1.0"]),
    ("mpl", "mozilla", r"mozilla public licen[sc]e", ["2.0", "1.1", "1.0"]),
    ("epl", "eclipse", r"eclipse public licen[sc]e", ["2.0", "1.0"]),
    ("cddl", "distribution", r"common development and distribution licen[sc]e", ["1.1", "1.0"]),
    ("eupl", "european", r"european union public licen[sc]e", ["1.2", "1.1", "1.0"]),
]

# label, keywords, pattern: names whose version, if any, is part of the name.
NAMES = [
    ("mit", "mit", r"(?:the )?mit licen[sc]e"),
    ("mit", "expat", r"expat licen[sc]e"),
    ("mit-0", "attribution", r"mit no attribution"),
    ("bsd-2-clause", "bsd freebsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd)(?: licen[sc]e)?|freebsd licen[sc]e"),
    ("bsd-3-clause", "bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)(?: licen[sc]e)?"),
    ("bsd-4-clause", "bsd", r"(?:original bsd|old bsd|bsd 4 clause|4 clause bsd)(?: licen[sc]e)?"),
    ("bsd", "bsd", r"bsd (?:style )?licen[sc]e"),
    ("isc", "isc", r"isc licen[sc]e"),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[sc]e"),
    ("libpng", "libpng", r"libpng licen[sc]e"),
    ("boost", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?"),
    ("artistic", "artistic", r"(?:clarified )?artistic licen[sc]e(?: version)?(?: [12] 0)?"),
    ("unlicense", "unlicense", r"(?:the )?unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python", "python", r"python software foundation licen[sc]e(?: version)?(?: 2)?"),
    ("php", "php", r"php licen[sc]e(?: version)?(?: 3 0[01]?)?"),
    ("ruby", "ruby", r"ruby licen[sc]e"),
    ("perl", "perl", r"same terms as perl(?: itself)?"),
    ("openssl", "openssl", r"openssl licen[sc]e"),
    ("postgresql", "postgresql", r"postgresql licen[sc]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    ("ofl", "font", r"sil open font licen[sc]e(?: version)?(?: 1 [01])?"),
    ("odbl", "database", r"open database licen[sc]e(?: version)?(?: v?1 0)?"),
    ("odc-by", "commons", r"open data commons attribution licen[sc]e"),
    ("pddl", "dedication", r"public domain dedication and licen[sc]e"),
    ("ogl", "government", r"open government licen[sc]e(?: version)?(?: v?[123] 0)?"),
    ("ecl", "educational", r"educational community licen[sc]e(?: version)?(?: [12] 0)?"),
    ("afl", "academic", r"academic free licen[sc]e(?: version)?(?: [123] [012])?"),
    ("osl", "open", r"open software licen[sc]e(?: version)?(?: [123] [01])?"),
    ("ms-pl", "microsoft", r"microsoft public licen[sc]e"),
    ("ms-rl", "microsoft", r"microsoft reciprocal licen[sc]e"),
    ("cpl", "common", r"common public licen[sc]e(?: version)?(?: 1 0)?"),
    ("ipl", "ibm", r"ibm public licen[sc]e(?: version)?(?: 1 0)?"),
    ("qpl", "public", r"q public licen[sc]e(?: version)?(?: 1 0)?"),
    ("sspl", "server", r"server side public licen[sc]e(?: version)?(?: 1)?"),
    ("busl", "business", r"business source licen[sc]e(?: version)?(?: 1 1)?"),
    ("elastic", "elastic", r"elastic licen[sc]e(?: version)?(?: 2 0)?"),
    ("openrail", "responsible", r"(?:open )?responsible ai licen[sc]e"),
    ("llama", "llama", r"llama (?:[234] )?community licen[sc]e"),
    ("public-domain", "domain", r"(?:released|placed|dedicated|is) (?:in|into|to) the public domain"),
]

# label, keywords, pattern: sentences that give a license away without naming it.
CLAUSES = [
    ("mit", "charge", r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "fee", r"permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee"),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification"),
    ("bsd-3-clause", "endorse", r"may be used to endorse or promote products derived from this software"),
    ("bsd-4-clause", "advertising", r"all advertising materials mentioning features or use of this software"),
    ("gpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu general public licen[sc]e"),
    ("lgpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu lesser general public licen[sc]e"),
    ("agpl", "redistribute", r"you can redistribute it and or modify it under the terms of the gnu affero general public licen[sc]e"),
    ("apache", "compliance", r"you may not use this file except in compliance with the licen[sc]e"),
    ("mpl", "source", r"this source code form is subject to the terms of the mozilla public licen[sc]e"),
    ("zlib", "implied", r"provided as is without any express or implied warranty in no event will the authors"),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain"),
    ("boost", "organization", r"permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("cc0", "waived", r"waived all copyright and related or neighboring rights"),
    ("proprietary", "proprietary", r"(?:proprietary and confidential|confidential and proprietary)"),
    ("proprietary", "written", r"without (?:the )?(?:prior|express|prior express) written (?:consent|permission)"),
    ("proprietary", "unauthorized unauthorised", r"unauthori[sz]ed (?:copying|use|distribution|reproduction)"),
]

NOTICES = [
    ("copyright", "copyright", r"copyright (?:c )?(?:19|20)[0-9]{2}"),
    ("licensed", "licensed licenced", r"licen[sc]ed under (?:the )?(?:terms of )?(?:the )?[^ ]+(?: licen[sc]e)?"),
    ("reserved", "reserved", r"(?:all|some|no) rights reserved"),
]


def license_rules() -> list[tuple[int, str, str, str]]:
    """All rules in order as (priority, label, keywords, pattern over single-spaced words).

    Every text that a pattern matches holds one of the rule's keywords as a whole word.
    """
    rules = []
    for label, keyword, name, versions in FAMILIES:
        for version in versions:
            full, spaced = f"{label}-{version}", version.replace(".", " ")
            number = spaced.split()[0]
            forms = f"{label} {label}v {label}{number} {label}v{number}"  # GPL 3, GPLv 3, GPL3 and GPLv3
            rules += [(1, full, forms, rf"{label} ?v? ?{spaced}(?: only| or later)?"),
                      (2, full, keyword, rf"{name}(?: version| v)? ?v?{spaced}(?: or (?:any )?later(?: version)?)?")]
        rules += [(3, label, keyword, name), (3, label, label, rf"(?:gnu )?{label}(?: licen[sc]e)?")]
    for kind in ("by", "by sa", "by nc", "by nd", "by nc sa", "by nc nd"):
        label = "cc-" + kind.replace(" ", "-")
        for version in ("4 0", "3 0", "2 5", "2 0", "1 0"):
            full = f"{label}-{version.replace(' ', '.')}"
            rules += [(1, full, "cc", rf"cc {kind} {version}"),
                      (1, full, "creativecommons", rf"creativecommons org licen[sc]es {kind} {version}")]
        words = {"by": "attribution", "sa": "share ?alike", "nc": "non ?commercial", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
        name = " ".join(words[x] for x in kind.split())
        rules += [(2, label, "creative", rf"creative commons {name}(?: [1-4] [05])?(?: international| unported| generic)?(?: licen[sc]e)?"),
                  (3, label, "cc", rf"cc {kind}")]
    rules += [(1, "cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"), (3, "creative-commons", "creative", r"creative commons")]
    rules += [(1, label, "spdx", rf"spdx licen[sc]e identifier {label.replace('-', ' ')}") for label, _, _ in NAMES]
    rules += [(2, *rule) for rule in NAMES] + [(3, *rule) for rule in CLAUSES] + [(4, *rule) for rule in NOTICES]
    return sorted(dict.fromkeys(rules), key=lambda r: r[0])


CONFIDENCE = {1: 1.0, 2: 0.9, 3: 0.7, 4: 0.4}  # by priority


def _places(phrase: str) -> Column:
    """Positions in ``words`` where the phrase's words stand one after the other."""
    parts = phrase.split()

    def here(k: Column) -> Column:
        hit = F.get("words", k) == parts[0]
        for i, part in enumerate(parts[1:], 1):
            hit = hit & F.coalesce(F.get("words", k + i) == part, F.lit(False))
        return hit

    return F.filter(F.sequence(F.lit(0), F.size("words") - 1), here)


def _spaces(text: Column) -> Column:
    return F.length(F.regexp_replace(text, "[^ ]+", ""))


def _matches(passage: Column, rule: Column) -> Column:
    """Every match of the rule in a passage of single-spaced words, with its first word and length."""
    pattern = F.concat(F.lit("(?<= )(?:"), rule["pattern"], F.lit(")(?= )"))
    found, between = F.regexp_extract_all(passage, pattern, F.lit(0)), F.split(passage, pattern)
    return F.transform(found, lambda text, k: F.struct(
        (_spaces(F.concat(F.array_join(F.slice(between, 1, k + 1), ""), F.array_join(F.slice(found, 1, k), ""))) - 1)
        .alias("first"),
        (_spaces(text) + 1).alias("length"), rule["priority"].alias("priority"), rule["rank"].alias("rank"),
        rule["label"].alias("label")))


def _outranked(one: Column, every: Column) -> Column:
    """Whether a detection lies inside another of higher priority, or a longer or earlier equal one."""
    return F.exists(every, lambda other: (
        (other["first"] <= one["first"]) & (other["first"] + other["length"] >= one["first"] + one["length"])
        & (F.struct(other["priority"], -other["length"], other["rank"])
           < F.struct(one["priority"], -one["length"], one["rank"]))))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Scan ``doc_id, text``; one row per document.

    Returns doc_id, n_words, places (first words of the base phrases by label), detections
    (first word, length, priority, rank, label) and score, the confidence of the best detection. A
    null text is empty. Other columns are ignored.
    """
    rules = license_rules()
    table = F.array(*[F.struct(F.lit(p).alias("priority"), F.lit(k).alias("rank"), F.lit(label).alias("label"),
                               F.array(*map(F.lit, words.split())).alias("keywords"), F.lit(pattern).alias("pattern"))
                      for k, (p, label, words, pattern) in enumerate(rules)])
    keywords = F.array(*[F.lit(k) for k in sorted({word for r in rules for word in r[2].split()})])
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.array_remove(F.split(F.lower(text), BREAKS), "").alias("words"))
    rows = rows.select("*", F.arrays_overlap("words", keywords).alias("near"))
    rows = rows.select("*", F.when(F.col("near"), F.filter(F.transform(
        F.sequence(F.lit(0), F.floor((F.size("words") - 1) / PASSAGE).cast("int")),
        lambda k: F.struct(
            (k * PASSAGE).alias("own"), F.greatest((k - 1) * PASSAGE, F.lit(0)).alias("first"),
            F.slice("words", F.greatest((k - 1) * PASSAGE, F.lit(0)) + 1, 3 * PASSAGE).alias("words"))),
        lambda passage: F.arrays_overlap(passage["words"], keywords))).alias("passages"))

    def detect(passage: Column) -> Column:
        joined = F.concat(F.lit(" "), F.array_join(passage["words"], " "), F.lit(" "))
        active = F.filter(table, lambda rule: F.arrays_overlap(passage["words"], rule["keywords"]))
        return F.struct(passage["own"].alias("own"), passage["first"].alias("first"),
                        F.flatten(F.transform(active, lambda rule: _matches(joined, rule))).alias("found"))

    def settle(passage: Column) -> Column:
        def start(one: Column) -> Column:
            return passage["first"] + one["first"]

        mine = F.filter(passage["found"], lambda one: (start(one) >= passage["own"])
                        & (start(one) < passage["own"] + PASSAGE) & ~_outranked(one, passage["found"]))
        return F.transform(mine, lambda one: one.withField("first", start(one)))

    rows = rows.select("doc_id", "words", "near", F.transform("passages", detect).alias("passages"))
    empty = F.array().cast("array<int>")
    places = F.struct(*[F.when(F.col("near"), _places(phrase)).otherwise(empty).alias(label)
                        for phrase, label in PHRASES.items()])
    rows = rows.select("doc_id", F.size("words").cast("long").alias("n_words"), places.alias("places"),
                       F.flatten(F.transform("passages", settle)).alias("detections"))
    score = F.element_at(F.create_map(*[F.lit(x) for pair in CONFIDENCE.items() for x in pair]),
                         F.array_min(F.transform("detections", lambda one: one["priority"])))
    return rows.withColumn("score", F.coalesce(score, F.lit(0.0)))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Base phrases and all license labels of every document."""
    rows = scan_licenses(documents(spark, folder))
    rows = rows.select("*", F.concat(*[F.col("places")[label] for label in PHRASES.values()]).alias("every"))
    base = F.array_compact(F.array(*[F.when(F.size(F.col("places")[label]) > 0, F.lit(label))
                                     for label in PHRASES.values()]))
    own = F.coalesce(F.transform("detections", lambda one: one["label"]), F.array().cast("array<string>"))
    return rows.select(
        "doc_id", "n_words", F.size("every").cast("long").alias("n_base"),
        F.array_min("every").cast("long").alias("first_word"), F.array_max("every").cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, own)), ",").alias("labels"), "score")
