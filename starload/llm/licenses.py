"""License notices in texts: ordered signature rules behind a keyword filter.

A rule is a regular expression over a text's words, with a label, a keyword without which it cannot match
and a priority. Rules come from two tables: how licenses are called and how notices name them. Words are
found and compared with the keywords in one pass over all bytes; only the surroundings of keywords are
shown to the rules that those keywords open. Of overlapping detections one that lies inside another of at
least its priority is dropped, so "lesser general public license" does not also count as the general one.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starload.llm.textblocks import ALPHANUMERIC, TextBlock, blocks

#: Phrases that always count, wherever their words stand in a row.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Label, keyword, and the license's name as a pattern over lower-case words without punctuation.
NAMES = [
    ("mit", "mit", r"mit(?: x11)?"),
    ("apache", "apache", r"apache(?: software)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license version 1 1"),
    ("apache-2.0", "apache", r"apache(?: software)?(?: license)?(?: version| v)? ?2(?: 0)?"),
    ("gpl", "gpl", r"gpl"),
    ("gpl", "general", r"(?:gnu )?general public"),
    ("gpl-2.0", "gpl", r"gpl(?: version| v)? ?2(?: 0)?"),
    ("gpl-3.0", "gpl", r"gpl(?: version| v)? ?3(?: 0)?"),
    ("gpl-2.0", "general", r"(?:gnu )?general public license(?: version| v) ?2(?: 0)?"),
    ("gpl-3.0", "general", r"(?:gnu )?general public license(?: version| v) ?3(?: 0)?"),
    ("lgpl", "lgpl", r"lgpl(?: (?:version |v)?[23](?: [01])?)?"),
    ("lgpl", "lesser", r"(?:gnu )?lesser general public"),
    ("lgpl", "library", r"(?:gnu )?library general public"),
    ("agpl", "agpl", r"agpl(?: (?:version |v)?3(?: 0)?)?"),
    ("agpl", "affero", r"(?:gnu )?affero general public"),
    ("gfdl", "gfdl", r"gfdl"),
    ("gfdl", "documentation", r"(?:gnu )?free documentation"),
    ("bsd", "bsd", r"bsd"),
    ("bsd-2-clause", "bsd", r"(?:simplified|freebsd|2 clause|two clause) bsd"),
    ("bsd-3-clause", "bsd", r"(?:new|revised|modified|3 clause|three clause) bsd"),
    ("isc", "isc", r"isc"),
    ("mpl", "mpl", r"mpl(?: [12] [01])?"),
    ("mpl", "mozilla", r"mozilla public"),
    ("epl", "eclipse", r"eclipse public"),
    ("eupl", "eupl", r"eupl"),
    ("eupl", "european", r"european union public"),
    ("cddl", "cddl", r"cddl"),
    ("cddl", "distribution", r"common development and distribution"),
    ("artistic", "artistic", r"(?:perl )?artistic"),
    ("boost", "boost", r"boost software"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python", "python", r"python(?: software foundation)?"),
    ("postgresql", "postgresql", r"postgresql"),
    ("ofl", "sil", r"sil open font"),
    ("cc0", "cc0", r"cc0(?: 1 0)?"),
    ("cc-by", "cc", r"cc by(?: [1-4] [05])?"),
    ("cc-by-sa", "cc", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by-nc", "cc", r"cc by nc(?: sa| nd)?(?: [1-4] [05])?"),
    ("cc-by-nd", "cc", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by", "attribution", r"creative commons attribution"),
    ("cc-by-sa", "attribution", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "attribution", r"creative commons attribution non ?commercial(?: share ?alike| no ?deriv(?:s|atives))?"),
    ("cc-by-nd", "attribution", r"creative commons attribution no ?deriv(?:s|atives)"),
]
#: Priority (also the confidence in percent) and how a notice names a license; NAME stands for its name.
NOTICES = [
    (100, r"spdx license identifier NAME"),
    (95, r"(?:licensed|released|distributed|published|available|provided|shared) under (?:the )?(?:terms of )?(?:the )?NAME"),
    (95, r"under the terms (?:and conditions )?of the NAME"),
    (90, r"(?:subject to|governed by|covered by|in accordance with) (?:the )?(?:terms of )?(?:the )?NAME"),
    (85, r"(?:see|read|copy of) the NAME licen[cs]e"),
    (80, r"licen[cs]e(?: is|:)? (?:the )?NAME"),
    (70, r"NAME (?:public )?licen[cs]e(?: (?:version|v) ?\d(?: \d)?)?"),
]
#: Notices that stand for themselves: label, keyword, priority, pattern.
OTHERS = [
    ("apache-2.0", "apache", 70, r"apache(?: software)? license(?: version| v) ?2(?: 0)?"),
    ("gpl-2.0", "general", 70, r"(?:gnu )?general public license(?: version| v) ?2(?: 0)?"),
    ("gpl-3.0", "general", 70, r"(?:gnu )?general public license(?: version| v) ?3(?: 0)?"),
    ("mit", "hereby", 98, r"permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission", 98, r"permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution", 98, r"redistribution and use in source and binary forms with or without modification"),
    ("public-domain", "domain", 80, r"(?:released|dedicated|placed) (?:in)?to the public domain"),
    ("public-domain", "domain", 60, r"(?:is|are) in the public domain"),
    ("proprietary", "reserved", 50, r"all rights reserved"),
    ("proprietary", "confidential", 60, r"proprietary and confidential"),
]
#: Names with the version joined on, which stand for themselves.
OTHERS += [(f"{name}-{version}.0", f"{name}{joint}{version}", 75, rf"{name}{joint}{version}(?: 0)?(?: (?:only|or later))?")
           for name, versions in {"gpl": "23", "lgpl": "23", "agpl": "3"}.items() for version in versions for joint in ("v", "")]
OTHERS += [("lgpl-2.1", f"lgpl{joint}2", 76, rf"lgpl{joint}2 1(?: (?:only|or later))?") for joint in ("v", "")]
#: No rule spans more words than this.
REACH = 24


@dataclass(frozen=True)
class Rule:
    label: str
    keyword: str
    priority: int
    pattern: re.Pattern


RULES = [Rule(label, key, priority, re.compile(rf"\b{pattern}\b")) for label, key, priority, pattern in OTHERS]
RULES += [Rule(label, key, priority, re.compile(rf"\b{notice.replace('NAME', f'(?:{name})')}\b"))
          for priority, notice in NOTICES for label, key, name in NAMES]
RULES.sort(key=lambda r: -r.priority)

_DETECTION = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64()), ("priority", pa.int64())])
SCHEMA = ("doc_id bigint, n_words bigint, base array<struct<label: string, first_word: bigint>>, "
          "detections array<struct<label: string, first_word: bigint, n_words: bigint, priority: bigint>>")


def _hashed(words: list[str]) -> np.ndarray:
    block = TextBlock(pa.array([" ".join(words)]))
    return block.hashes(*block.words(ALPHANUMERIC)[:2])


def detect(words: list[str], keywords: set[str]) -> list[tuple[str, int, int, int]]:
    """Label, first word, number of words and priority of each detection that no other one contains."""
    text = " ".join(words)
    spaces = [i for i, c in enumerate(text) if c == " "]
    found: dict[int, list[tuple[str, int, int, int]]] = {}  # by first word; none is longer than REACH, so few can overlap
    for rule in RULES:
        if rule.keyword in keywords:
            for m in rule.pattern.finditer(text):
                first = bisect_left(spaces, m.start())
                last = first + m.group().count(" ")
                near = [d for at in range(first - REACH, last + 1) for d in found.get(at, ())]
                if not any(a <= first and last <= a + n - 1 and p >= rule.priority for _, a, n, p in near):
                    for d in near:
                        if first <= d[1] and d[1] + d[2] - 1 <= last and rule.priority >= d[3]:
                            found[d[1]].remove(d)
                    found.setdefault(first, []).append((rule.label, first, last - first + 1, rule.priority))
    return sorted((d for at in found.values() for d in at), key=lambda d: (d[1], d[0]))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``base`` (places of the base phrases) and ``detections`` of the rules.

    Words are runs of digits, ASCII letters (case ignored) and non-ASCII characters, numbered from 0 over the
    whole text. NULL and empty texts have no words and no detections. Repeated rows are each answered, other
    columns are left out.
    """
    keywords = sorted({r.keyword for r in RULES})
    phrases = [(p.split(), label) for p, label in BASE.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = _hashed(keywords)
        order = np.argsort(codes)
        base_codes = [(_hashed(words), label) for words, label in phrases]
        for rows, block in blocks(batches, lower=True):
            starts, ends, ptr = block.words(ALPHANUMERIC)
            words, n = block.hashes(starts, ends), len(block)
            base: list[list] = [[] for _ in range(n)]
            for code, label in base_codes:
                at = np.flatnonzero(words[: max(0, len(words) - len(code) + 1)] == code[0])
                for k in range(1, len(code)):
                    at = at[words[at + k] == code[k]]
                own = np.searchsorted(ptr, at, "right") - 1
                whole = at + len(code) <= ptr[own + 1]
                for i, first in zip(own[whole].tolist(), (at - ptr[own])[whole].tolist()):
                    base[i].append({"label": label, "first_word": first})
            place = np.searchsorted(codes[order], words)
            hit = np.flatnonzero(codes[order][np.minimum(place, len(codes) - 1)] == words)
            own = np.searchsorted(ptr, hit, "right") - 1
            detections: list[list] = [[] for _ in range(n)]
            low, high = np.maximum(hit - REACH, ptr[own]), np.minimum(hit + REACH + 1, ptr[own + 1])
            new = np.ones(len(hit), bool)
            new[1:] = (low[1:] >= high[:-1]) | (own[1:] != own[:-1])
            first, last = np.flatnonzero(new), np.flatnonzero(np.append(new[1:], True)) if len(hit) else []
            for a, b in zip(first, last):
                lo, hi, i = low[a], high[b], own[a]
                near = [block.data[s:e].tobytes().decode() for s, e in zip(starts[lo:hi], ends[lo:hi])]
                keys = {keywords[k] for k in order[place[hit[a : b + 1]]]}
                detections[i] += [dict(zip(_DETECTION.names, (label, int(at + lo - ptr[i]), size, priority)))
                                  for label, at, size, priority in detect(near, keys)]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.diff(ptr)),
                 pa.array(base, pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64())]))),
                 pa.array(detections, pa.list_(_DETECTION))], names=["doc_id", "n_words", "base", "detections"])

    return documents.select("doc_id", "text").mapInArrow(run, SCHEMA)
