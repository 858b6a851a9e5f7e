"""Recognises licences by their sentences, in SQL functions only.

One regular expression finds the known licence sentences of a text. A sentence
begins at the start of a line or after another sentence, ends likewise, and may
run over line breaks and blank lines of any kind. The identifiers found, in
order, are matched against rules, each an ordered list of sentences that
together state one licence. Where a longer rule matches, the shorter ones that
it contains do not.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_GNU = ("This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the "
        "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_ONLY = ("This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as "
             "published by the Free Software Foundation.")
_SOURCE = ("Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
           "disclaimer.")
_BINARY = ("Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
           "disclaimer in the documentation and/or other materials provided with the distribution.")
_ADVERTISING = ("All advertising materials mentioning features or use of this software must display the following "
                "acknowledgement: This product includes software developed by <owner>.")
_NAMES = ("Neither the name of <owner> nor the names of its contributors may be used to endorse or promote products derived from "
          "this software without specific prior written permission.")
_ISC = ("Permission to use, copy, modify, {} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.")

#: Licence notices: the rule's licence and its sentences in order, as they are usually written; <...> is any name.
RULES = [
    ("Apache-2.0", ["Licensed under the Apache License, Version 2.0."]),
    ("Apache-2.0", ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                    "compliance with the License."]),
    ("MIT", ["Released under the MIT License."]),
    ("MIT", ["Licensed under the MIT License."]),
    ("MIT", ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
             'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
             "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
             "to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above "
             "copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."]),
    ("GPL-3.0", ["This work is licensed under the GNU General Public License, version 3."]),
    ("GPL-3.0-or-later", [_GNU.format("program", "General Public License", "3")]),
    ("GPL-2.0-or-later", [_GNU.format("program", "General Public License", "2")]),
    ("CC-BY-NC-4.0", ["Licensed under CC BY-NC 4.0."]),
    ("CC-BY-4.0", ["Licensed under CC BY 4.0."]),
    ("CC-BY-SA-4.0", ["Licensed under CC BY-SA 4.0."]),
    ("BSD-2-Clause", [_SOURCE, _BINARY]),
    ("all-rights-reserved", ["All rights reserved."]),
    ("BSD-3-Clause", [_SOURCE, _BINARY, _NAMES]),
    ("BSD-4-Clause", [_SOURCE, _BINARY, _ADVERTISING, _NAMES]),
    ("GPL-2.0-only", [_GNU_ONLY.format("program", "General Public License", "2")]),
    *((f"LGPL-{version}-or-later", [_GNU.format(work, "Lesser General Public License", version.removesuffix(".0"))])
      for work in ("library", "program") for version in ("2.1", "3.0")),
    ("AGPL-3.0-or-later", [_GNU.format("program", "Affero General Public License", "3")]),
    ("MPL-2.0", ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."]),
    ("ISC", [_ISC.format("and/or")]),
    ("ISC", [_ISC.format("and")]),
    ("CC0-1.0", ["To the extent possible under law, <owner> has waived all copyright and related or neighboring rights to <work>."]),
    ("Unlicense", ["This is free and unencumbered software released into the public domain."]),
    *((f"CC-{code}-4.0", [f"This work is licensed under a Creative Commons {name} 4.0 International License."]) for code, name in (
        ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
        ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))),
]


def _pattern(sentence: str) -> str:
    """A sentence as a regular expression over lower-case text: its words, with anything but words between them."""
    words = re.findall("<|[a-z0-9]+", re.sub("<[^>]*>", "<", sentence.lower()))
    return "[^a-z0-9]+".join("(?s:.{1,100}?)" if x == "<" else x for x in words)


def _sentence_ids(rules: list[tuple[str, list[str]]]) -> dict[str, int]:
    return {s: i for i, s in enumerate(dict.fromkeys(_pattern(x) for _, sentences in rules for x in sentences))}


def _found(text: Column, known: dict[str, int]) -> Column:
    """Identifiers of the known sentences, in order."""
    any_known = "|".join(sorted(known, key=len, reverse=True))
    # What precedes a sentence on its line may hold signs, such as those of a comment, but no further start of a sentence.
    sentence = rf"(?:^|[\r\n]|[.!?]\s)(?:(?![.!?]\s)[^a-z0-9\r\n])*+({any_known})(?=[^a-z0-9]*?(?:[\r\n]|[.!?]\s|$))"
    return F.coalesce(
        F.transform(F.regexp_extract_all(F.lower(text), F.lit(sentence), F.lit(1)),
                    lambda s: F.coalesce(*(F.when(s.rlike(f"^{pattern}$"), F.lit(i)) for pattern, i in known.items()))),
        F.array().cast("array<int>"))


def licence_scan(docs: DataFrame, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Per document the licences that its text states.

    Returns for every row ``doc_id``, ``sentence_ids`` (known licence sentences
    in order) and ``licences`` (sorted names of the rules matched; empty for
    null and empty texts). Other columns are ignored.
    """
    known = _sentence_ids(rules)
    read = docs.select("doc_id", _found(F.col("text"), known).alias("sentence_ids"))
    row = F.array_join(F.transform("sentence_ids", lambda i: F.concat(F.lit("<"), i.cast("string"), F.lit(">"))), "")
    orders = ["".join(f"<{known[_pattern(s)]}>" for s in sentences) for _, sentences in rules]

    def stated(order: str) -> Column:
        """Whether the sentences occur in this order, other than as a part of a longer rule's."""
        rest = row
        for longer in sorted({x for x in orders if order in x and x != order}, key=len, reverse=True):
            rest = F.replace(rest, F.lit(longer), F.lit("|"))
        return rest.contains(order)

    matched = F.array(*(F.when(stated(order), F.lit(name)) for order, (name, _) in zip(orders, rules, strict=True)))
    return read.select("doc_id", "sentence_ids", F.array_sort(F.array_distinct(F.array_compact(matched))).alias("licences"))
