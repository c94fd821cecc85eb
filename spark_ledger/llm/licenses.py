"""Finds license notices in texts by templates.

A template is a notice in which some parts may be missing and some may be
replaced.  It is compiled into an automaton over words that accepts every
wording the template allows, and nothing in which a mandatory word differs.

Markup: ``[ ... ]`` encloses an optional part and may be nested; ``<n>`` stands
for up to ``n`` words of any kind, such as a name or year.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spark_ledger.llm.text_arrays import ALPHANUMERIC, LOWER, SpanHasher, text_blocks, word_spans


@dataclass(frozen=True)
class Template:
    """A notice: the label it proves, whether it is a plain phrase, and its marked-up wording.

    The wording must start with two mandatory words.
    """

    label: str
    phrase: bool
    wording: str


# Parts that several license texts share; the texts differ in the conditions between them.
_MIT_GRANT = """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal [in] [with] the software without restriction including without limitation the rights
    to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the
    software is furnished to do so"""
_MIT_NOTICE = """subject to the following conditions the above copyright notice and this permission notice [including the next
    paragraph] shall be included in all copies or substantial portions of the software"""
_MIT_DISCLAIMER = """the software is provided as is without warranty of any kind express or implied including but not limited to the
    warranties of merchantability fitness for a particular purpose and [noninfringement] [non infringement] in no event shall <12>
    be liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from out of or in
    connection with the software or the use or other dealings [in] [with] the software"""
_ISC_GRANT = "permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted"
_ISC_DISCLAIMER = """the software is provided as is and <12> disclaims all warranties with regard to this software including all implied
    warranties of merchantability and fitness in no event shall <12> be liable for any special direct indirect or consequential damages
    or any damages whatsoever resulting from loss of use data or profits whether in an action of contract negligence or other tortious
    action arising out of or in connection with the use or performance of this software"""
_SOURCE_AND_BINARY = """[1] redistributions of source code must retain the above copyright notice this list of conditions and the
    following [disclaimer] [disclaimers] [2] redistributions in binary form must reproduce the above copyright notice this list of
    conditions and the following [disclaimer] [disclaimers] in the documentation and or other materials provided with the distribution"""
_BSD_GRANT = f"""redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met {_SOURCE_AND_BINARY}"""
_ADVERTISING = """[3] all advertising materials mentioning features or use of this software must display the following acknowledgement
    this product includes software developed by <20>"""
_NO_ENDORSEMENT = """[3] [4] neither the [name] [names] of <20> nor the names of its contributors may be used to endorse or promote
    products derived from this software without specific prior written permission"""
_BSD_DISCLAIMER = """this software is provided by <12> as is and any express or implied warranties including but not limited to the
    implied warranties of merchantability and fitness for a particular purpose are disclaimed in no event shall <12> be liable for any
    direct indirect incidental special exemplary or consequential damages including but not limited to procurement of substitute goods
    or services loss of use data or profits or business interruption however caused and on any theory of liability whether in contract
    strict liability or tort including negligence or otherwise arising in any way out of the use of this software even if advised of
    the possibility of such damage"""

TEMPLATES = (
    Template("mit", True, "under the mit license"),
    Template("apache-2", True, "apache license version 2"),
    Template("cc-by-nc", True, "cc by nc"),
    Template("mit", False, f"{_MIT_GRANT} {_MIT_NOTICE} {_MIT_DISCLAIMER}"),
    Template("mit-0", False, f"{_MIT_GRANT} {_MIT_DISCLAIMER}"),
    Template("json", False, f"{_MIT_GRANT} {_MIT_NOTICE} the software shall be used for good not evil {_MIT_DISCLAIMER}"),
    Template("ncsa", False, f"{_MIT_GRANT} subject to the following conditions {_SOURCE_AND_BINARY} {_NO_ENDORSEMENT} {_MIT_DISCLAIMER}"),
    Template("apache-2", False, "licensed under the apache license version 2 [0] [the license] [you may not use this <2> except in compliance with the license]"),
    Template("cc-by-nc-4", False, "licensed under [a] [the] cc by nc 4 [0] [international] [license]"),
    Template("cc-by-nc-4", False, "creative commons attribution noncommercial 4 0 [international] [public] [license]"),
    Template("cc-by-4", False, "creative commons attribution 4 0 [international] [public] [license]"),
    Template("cc-by-sa-4", False, "creative commons attribution sharealike 4 0 [international] [public] [license]"),
    Template("gpl-3", False, "gnu general public license [as published by the free software foundation] [either] version 3 [of the license] [or [at your option] any later version]"),
    Template("gpl-2", False, "gnu general public license [as published by the free software foundation] [either] version 2 [of the license] [or [at your option] any later version]"),
    Template("lgpl-3", False, "gnu lesser general public license [as published by the free software foundation] [either] version 3 [of the license] [or [at your option] any later version]"),
    Template("mpl-2", False, "subject to the terms of the mozilla public license v 2 [0]"),
    Template("bsd-2", False, f"{_BSD_GRANT} {_BSD_DISCLAIMER}"),
    Template("bsd-3", False, f"{_BSD_GRANT} {_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("bsd-4", False, f"{_BSD_GRANT} {_ADVERTISING} {_NO_ENDORSEMENT} {_BSD_DISCLAIMER}"),
    Template("isc", False, f"{_ISC_GRANT} provided that the above copyright notice and this permission notice appear in all copies {_ISC_DISCLAIMER}"),
    Template("0bsd", False, f"{_ISC_GRANT} {_ISC_DISCLAIMER}"),
    Template("all-rights-reserved", False, "copyright c [<2>] <6> all rights reserved"),
)

def word_hashes(text: str) -> np.ndarray:
    """The hashes of a text's words, as templates and scans compare them."""
    block = next(text_blocks(pa.array([text])))
    data = LOWER[block.data]
    block = type(block)(0, data, block.starts, block.ends)
    starts, ends, _ = word_spans(block, ALPHANUMERIC)
    return SpanHasher(data)(starts, ends)


class Automaton:
    """Accepts the wordings of one template."""

    def __init__(self, wording: str):
        self._words: list[dict[int, int]] = [{}]
        self._skips: list[list[int]] = [[]]
        self._any: list[int | None] = [None]
        at, opened, self.literals = 0, [], 0
        for part in re.findall(r"\[|\]|<\d+>|[^\s\[\]<>]+", wording):
            if part == "[":
                opened.append(at)
            elif part == "]":
                at = self._skip_from([opened.pop()], at)
            elif part[0] == "<":
                froms = []
                for _ in range(int(part[1:-1])):
                    froms.append(at)
                    self._any[at] = self._state()
                    at = self._any[at]
                at = self._skip_from(froms, at)
            else:
                self.literals += 1
                at = self._add_word(at, part)
        self._final = at

    def _state(self) -> int:
        self._words.append({})
        self._skips.append([])
        self._any.append(None)
        return len(self._words) - 1

    def _add_word(self, at: int, word: str) -> int:
        state = self._state()
        self._words[at][int(word_hashes(word)[0])] = state
        return state

    def _skip_from(self, froms: list[int], at: int) -> int:
        """A new state behind ``at`` that the states ``froms`` reach without a word."""
        end = self._state()
        for state in [*froms, at]:
            self._skips[state].append(end)
        return end

    def _reach(self, states: dict[int, int]) -> dict[int, int]:
        waiting = list(states)
        while waiting:
            state = waiting.pop()
            for other in self._skips[state]:
                if states.get(other, -1) < states[state]:
                    states[other] = states[state]
                    waiting.append(other)
        return states

    def match(self, words: np.ndarray, start: int, end: int) -> tuple[int, float] | None:
        """The longest accepted run of words from ``start``, as its end and the
        share of the template's own words that it holds."""
        states, found = self._reach({0: 0}), None
        for at in range(start, end):
            word, following = int(words[at]), {}
            for state, literals in states.items():
                for other, more in ((self._words[state].get(word), 1), (self._any[state], 0)):
                    if other is not None:
                        following[other] = max(following.get(other, 0), literals + more)
            if not following:
                break
            states = self._reach(following)
            if self._final in states:
                found = (at + 1, states[self._final] / self.literals)
        return found


_MATCHES = T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("phrase", T.BooleanType()),
                                     T.StructField("start", T.LongType()), T.StructField("end", T.LongType()), T.StructField("share", T.DoubleType())]))


def scan_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text_column: str = "text") -> DataFrame:
    """Adds ``n_words`` and ``matches``: every place where a template matches,
    with its label, its words as a range from 0, and the share of the
    template's own words, optional ones included, that the text holds there.

    Null and empty texts have no words and no matches.  Columns that have the
    new names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("n_words", "matches")]
    at = kept.index(text_column)
    schema = T.StructType([*docs.select(*kept).schema.fields, T.StructField("n_words", T.LongType()), T.StructField("matches", _MATCHES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [Automaton(t.wording) for t in templates]
        openings: dict[int, list[int]] = {}
        for number, template in enumerate(templates):
            openings.setdefault(_pairs(word_hashes(template.wording))[0], []).append(number)
        wanted = np.sort(np.array(list(openings), np.uint64))
        for batch in batches:
            for block in text_blocks(batch.column(at)):
                data = LOWER[block.data]
                starts, ends, first = word_spans(type(block)(block.first, data, block.starts, block.ends), ALPHANUMERIC)
                words = SpanHasher(data)(starts, ends)
                pairs = _pairs(words)
                places = np.flatnonzero(wanted[np.searchsorted(wanted, pairs) % len(wanted)] == pairs)
                matches: list[list[dict]] = [[] for _ in block.starts]
                for place, row in zip(places, np.searchsorted(first, places, side="right") - 1):
                    for number in openings[pairs[place]]:
                        if found := automata[number].match(words, place, first[row + 1]):
                            matches[row].append({"label": templates[number].label, "phrase": templates[number].phrase,
                                                 "start": place - first[row], "end": found[0] - first[row], "share": found[1]})
                rows = batch.slice(block.first, len(block.starts))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(np.diff(first)), pa.array(matches, _ARROW_MATCHES)], schema.names)

    return docs.select(*kept).mapInArrow(run, schema)


_ARROW_MATCHES = pa.list_(pa.struct([("label", pa.string()), ("phrase", pa.bool_()), ("start", pa.int64()), ("end", pa.int64()), ("share", pa.float64())]))


def _pairs(words: np.ndarray) -> np.ndarray:
    """One number for each word and the next."""
    return words[:-1] * np.uint64(3) + words[1:]


def license_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices in the table ``documents``; the columns on phrases count
    only the plain phrases, ``labels`` and ``score`` come from all templates."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = scan_licenses(docs).select("doc_id", "n_words", "matches", F.filter("matches", lambda m: m["phrase"]).alias("phrases"))
    labels = lambda matches: F.array_join(F.sort_array(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.select("doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
                        F.array_min(F.transform("phrases", lambda m: m["start"])).alias("first_word"),
                        F.array_max(F.transform("phrases", lambda m: m["start"])).alias("last_word"),
                        labels("phrases").alias("base_labels"), labels("matches").alias("labels"),
                        F.coalesce(F.array_max(F.transform("matches", lambda m: m["share"])), F.lit(0.0)).alias("score"))
