"""Recognise licences by the sentences they are made of, with Spark functions alone.

Each sentence of a text is normalised (lower case, other characters than letters and digits
collapsed) and mapped to the identifier of a known licence sentence. The sequence of identifiers is
then matched against ordered rules. It is one scan without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Known licence sentences, normalised, with their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "this project is licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the apache license version 2 0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-2-condition",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd-source",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "bsd-binary",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2-notice",
    "this is free and unencumbered software released into the public domain": "unlicense-notice",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "licensed under the gnu general public license version 3": "gpl-3-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4-notice",
    "this work is licensed under cc by nc 4 0": "cc-by-nc-4-notice",
    "licensed under cc by 4 0": "cc-by-4-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4-notice",
    "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license the software to use reproduce display distribute execute and transmit the software and to prepare derivative works of the software and to permit third parties to whom the software is furnished to do so all subject to the following": "bsl-1-grant",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions": "zlib-grant",
    "boost software license version 1 0": "bsl-1-title",
    "boost software license version 1 0 august 17th 2003": "bsl-1-title",
    "eclipse public license v 2 0": "epl-2-title",
    "eclipse public license version 2 0": "epl-2-title",
    "zlib license": "zlib-title",
    "the zlib license": "zlib-title",
    "all rights reserved": "all-rights-reserved",
}

# Licences and the sentence identifiers (regular expressions) that must follow each other, most specific rule first.
RULES = [
    ("MIT", ["mit-grant", "mit-condition"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-2-notice", "apache-2-condition"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary(?! bsd-endorsement)"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("Unlicense", ["unlicense-notice"]),
    ("GPL-3.0", ["gpl-3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("BSL-1.0", ["bsl-1-(?:title|grant)"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("Zlib", ["zlib-(?:title|grant)"]),
]

# The GNU licences share one notice, in which a comma or a semicolon stands before the version.
for _kind, _name, _versions in (("", "GPL", ("2.0", "3.0")), ("lesser ", "LGPL", ("2.1", "3.0")), ("affero ", "AGPL", ("3.0",))):
    _grant = f"you can redistribute it and or modify it under the terms of the gnu {_kind}general public license as published by the free software foundation"
    SENTENCES[_grant] = f"{_name.lower()}-grant"
    for _version in _versions:
        _either = f"either version {_version.removesuffix('.0').replace('.', ' ')} of the license or at your option any later version"
        SENTENCES |= {_either: f"version-{_version}", f"{_grant} {_either}": f"{_name.lower()}-{_version}-grant"}
        RULES += [(f"{_name}-{_version}", [f"{_name.lower()}-{_version}-grant"]), (f"{_name}-{_version}", [f"{_name.lower()}-grant", f"version-{_version}"])]

# Full texts begin with a heading and a dated version, on one or two lines.
for _name, _heading, _dated in (
        ("Apache-2.0", "apache license", "version 2 0 january 2004"), ("GPL-1.0", "gnu general public license", "version 1 february 1989"),
        ("GPL-2.0", "gnu general public license", "version 2 june 1991"), ("GPL-3.0", "gnu general public license", "version 3 29 june 2007"),
        ("LGPL-2.0", "gnu library general public license", "version 2 june 1991"), ("LGPL-2.1", "gnu lesser general public license", "version 2 1 february 1999"),
        ("LGPL-3.0", "gnu lesser general public license", "version 3 29 june 2007"), ("AGPL-3.0", "gnu affero general public license", "version 3 19 november 2007")):
    _title, _first, _second = f"{_name.lower()}-title", f"{_heading.replace(' ', '-')}-heading", f"{_dated.replace(' ', '-')}"
    SENTENCES |= {f"{_heading} {_dated}": _title, f"{_heading} {_dated} http www apache org licenses": _title, _heading: _first, _dated: _second}
    RULES += [(_name, [_title]), (_name, [_first, _second])]
SENTENCES["mozilla public license version 2 0"] = "mpl-2.0-title"
RULES.append(("MPL-2.0", ["mpl-2.0-title"]))

# Names of licences in notices and SPDX lines, normalised.
NAMES = {
    "MIT": ["mit license", "mit"],
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "bsd 3 clause"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license", "bsd 2 clause"],
    "ISC": ["isc license", "isc"],
    "MPL-1.1": ["mozilla public license version 1 1", "mpl 1 1"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license 2 0", "mpl 2 0"],
    "Unlicense": ["unlicense"],
    "CC0-1.0": ["cc0 1 0 universal", "cc0 1 0"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0", "bsl 1 0"],
    "EPL-2.0": ["eclipse public license version 2 0", "eclipse public license v 2 0", "eclipse public license 2 0", "epl 2 0"],
    "Zlib": ["zlib license", "zlib"],
}
for _name, _kind, _versions in (("GPL", "", "123"), ("LGPL", "lesser ", ("2", "2.1", "3")), ("LGPL", "library ", "2"), ("AGPL", "affero ", "3")):
    for _version in _versions:
        _short, _full = _name.lower(), _version if "." in _version else f"{_version}.0"
        NAMES.setdefault(f"{_name}-{_full}", []).extend(
            f"{n} {v}".strip() for v in {_version.replace(".", " "), _full.replace(".", " ")}
            for n in (f"gnu {_kind}general public license version", f"gnu {_kind}general public license", f"gnu {_short} version", f"gnu {_short}", f"{_short} version", _short))
        NAMES[f"{_name}-{_full}"] += [f"{n}v{_version.replace('.', ' ')}" for n in (f"gnu {_kind}general public license ", f"gnu {_short} ", f"{_short} ", _short)]
for _code, _words in (("by", "attribution"), ("by-sa", "attribution sharealike"), ("by-nd", "attribution noderivatives"), ("by-nc", "attribution noncommercial"),
                      ("by-nc-sa", "attribution noncommercial sharealike"), ("by-nc-nd", "attribution noncommercial noderivatives")):
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        _short, _number = f"cc {_code.replace('-', ' ')}", _version.replace(".", " ")
        NAMES[f"CC-{_code.upper()}-{_version}"] = [f"{_short} {_number}", f"{_short} {_number} license", *(
            f"creative commons {_words} {_number} {kind}license" for kind in ("", "international ", "unported ", "generic "))]
RULES += [(_name, [f"{_name.lower()}-name"]) for _name in NAMES]

_BEFORE_NAME = (r"^(?:spdx license |(?:(?:this|the) (?:\w+ ){0,4}?is |it is |is )?(?:also )?(?:licensed|released|distributed|made available|available) "
                r"under (?:the terms (?:and conditions )?of )?(?:the |an |a )?)")
_AFTER_NAME = r"(?: of the license)?(?: only| or (?:at your option )?(?:any )?later(?: version)?)?(?: with .*exception.*)?(?: the license)?$"
_ENDORSEMENT = " be used to endorse or promote products derived from this software without specific prior written permission"


def _normal(sentence: Column) -> Column:
    return F.trim(F.regexp_replace(sentence, r"[^\p{L}\p{N}]+", " "))


_LABEL = r"(?:spdx-license-identifier|(?<=^|\n)[ \t#*/;-]*licen[sc]e):[ \t]*"
#: An SPDX expression that fills its line: identifiers joined by operators.
_EXPRESSION = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[a-z][a-z0-9.+-]*\)*(?:[ \t]+(?:or|and|with)[ \t]+\(*[a-z][a-z0-9.+-]*\)*)*)(?=[ \t]*(?:\*/|-->|[\r\n]|$))"


def _labelled_sentences(text: Column) -> Column:
    """Each licence of an SPDX line, or of a line "License: ...", as a sentence of its own."""
    marked = F.regexp_replace(text, _LABEL, "\n\nspdx-license ")
    split = F.regexp_replace(marked, r"(?<=\nspdx-license [^\n]{0,200})[ )]+(?:or|and)[ (]+", "\n\nspdx-license ")
    return F.when(text.contains("license:") | text.contains("licence:") | text.contains("spdx-license-identifier:"), split).otherwise(text)


def _spdx_identifiers(text: Column) -> Column:
    """The identifiers of all SPDX lines as they stand, without exceptions; NULL if there are none."""
    expressions = F.array_join(F.regexp_extract_all(text, F.lit(_EXPRESSION), 1), " OR ")
    plain = F.regexp_replace(F.regexp_replace(expressions, r"(?i)[ \t]+with[ \t]+[^ \t]+", ""), r"[()]", "")
    return F.when(text.rlike("(?i)spdx-license-identifier:"), F.filter(F.split(plain, r"(?i)[ \t]+(?:or|and)[ \t]+"), lambda i: i != ""))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, licenses, sentence_ids`` per row: the licences recognised, in the order of the
    rules and each once, and the known licence sentences in the order of the text.

    A sentence ends at a full stop, question or exclamation mark, semicolon or colon before white
    space, or at a blank line. One that is not known is read again with every line break as an end,
    for notices that stand on lines of their own. Names of holders, and how a notice leads up to the
    name of its licence, may vary. An SPDX identifier that is not among the rules is returned as it stands.
    "All rights reserved" also stands above open licences, so it means ``Proprietary`` only without one.
    Null, empty and other texts without a known sentence get empty arrays. Repeated rows each get a
    row, and other columns are not read. An empty table gives no rows.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])

    names = F.create_map(*[F.lit(x) for name, forms in NAMES.items() for form in dict.fromkeys(forms) for x in (form, f"{name.lower()}-name")])

    def identifier_of(normal: Column) -> Column:
        name = F.regexp_replace(F.regexp_replace(normal, _BEFORE_NAME, ""), _AFTER_NAME, "")
        return F.coalesce(F.element_at(known, normal), F.when(normal.rlike(_BEFORE_NAME), F.element_at(names, name)),
                          F.when(normal.endswith(_ENDORSEMENT), F.lit("bsd-endorsement")))

    def identifiers(sentences: Column) -> Column:
        return F.transform(F.transform(sentences, _normal), identifier_of)

    def with_lines(sentence: Column, found: Column) -> Column:
        lines = F.when(sentence.contains("\n"), identifiers(F.split(sentence, "\n")))
        return F.when(found.isNotNull(), F.array(found)).otherwise(F.coalesce(lines, F.array().cast("array<string>")))

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.split(_labelled_sentences(F.lower(whole)), r"[.?!;:]+\s+|\n\s*\n").alias("sentences"),
                       _spdx_identifiers(whole).alias("spdx"))
    found = F.flatten(F.zip_with("sentences", identifiers(F.col("sentences")), with_lines))
    found = rows.select("doc_id", "spdx", F.filter(found, lambda i: i.isNotNull()).alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matched = F.array(*[F.when(sequence.rlike(f" {' '.join(ids)} "), name) for name, ids in RULES])
    unknown = F.filter("spdx", lambda i: F.element_at(names, F.regexp_replace(_normal(F.lower(i)), _AFTER_NAME, "")).isNull())
    licenses = F.array_distinct(F.concat(F.filter(matched, lambda m: m.isNotNull()), F.coalesce(unknown, F.array().cast("array<string>"))))
    reserved = F.array_contains("sentence_ids", "all-rights-reserved")
    return found.select("doc_id", "sentence_ids", licenses.alias("licenses"), reserved.alias("_reserved")).select(
        "doc_id", F.when((F.size("licenses") == 0) & F.col("_reserved"), F.array(F.lit("Proprietary"))).otherwise(F.col("licenses")).alias("licenses"), "sentence_ids")
