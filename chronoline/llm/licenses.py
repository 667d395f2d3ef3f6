"""License scans: ordered signature rules over the words of a text.

A cheap keyword test picks the texts worth a closer look.  Each rule then runs
only where its own keyword occurs.  Detections overlap (a name inside a full
notice, a general family inside a version), so one that lies inside another of
the same or a higher priority is dropped.  All of it is built-in expressions.
"""

from __future__ import annotations

import json
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoline.llm.staging import read_table

# Phrases whose every occurrence counts, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


class Rule(NamedTuple):
    keyword: str  # plain text that any match contains, with the space before it
    pattern: str  # regular expression over lower-case words with single spaces between
    label: str
    priority: int  # 1 is strongest: notices, then identifiers, then names


# Label, keyword, and a pattern of the license's name, written over words: punctuation counts as a space.
NAMES = (
    ("0bsd", "bsd", r"(?:bsd zero clause|zero clause bsd|0bsd)(?: license)?"),
    ("afl-3.0", "academic free", r"academic free license(?: v| version)? ?3(?: 0)?"),
    ("agpl-3", "affero", r"(?:gnu )?affero general public license(?: v| version)? ?3(?: 0)?"),
    ("apache-1.1", "apache", r"apache(?: software)? license(?: v| version)? ?1 1"),
    ("apache-2", "apache", r"apache(?: software)? license(?: v| version)? ?2(?: 0)?"),
    ("artistic-2", "artistic", r"artistic license(?: v| version)? ?2(?: 0)?"),
    ("blueoak-1.0.0", "blue oak", r"blue oak model license(?: 1 0 0)?"),
    ("bsd-2-clause", "bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: license)?"),
    ("bsd-3-clause", "bsd", r"(?:bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd)(?: license)?"),
    ("bsd-4-clause", "bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: license)?"),
    ("bsl-1.0", "boost", r"boost software license(?: v| version)?(?: 1 0)?"),
    ("busl-1.1", "business source", r"business source license(?: v| version)?(?: 1 1)?"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by", r"cc by(?: [1-4] [05])?(?! nc| nd| sa)"),
    ("cc-by-nc", "cc by nc", r"cc by nc(?: [1-4] [05])?(?! nd| sa)"),
    ("cc-by-nc-nd", "cc by nc nd", r"cc by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "cc by nc sa", r"cc by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "cc by nd", r"cc by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "cc by sa", r"cc by sa(?: [1-4] [05])?"),
    ("cc-by", "creative commons", r"creative commons attribution(?: [1-4] [05])?(?! non| no | share)"),
    ("cc-by-nc", "creative commons", r"creative commons attribution non ?commercial(?: [1-4] [05])?(?! no | share)"),
    ("cc-by-nc-sa", "creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1-4] [05])?"),
    ("cc-by-nc-nd", "creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s?(?: works)?"),
    ("cc-by-nd", "creative commons", r"creative commons attribution no ?deriv(?:ative)?s?(?: works)?(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons attribution share ?alike(?: [1-4] [05])?"),
    ("cddl-1.0", "common development", r"common development and distribution license(?: v| version)?(?: 1 [01])?"),
    ("cecill", "cecill", r"cecill(?: b| c)?(?: 2 1)?(?: license)?"),
    ("cpl-1.0", "common public", r"common public license(?: v| version)?(?: 1 0)?"),
    ("ecl-2.0", "educational community", r"educational community license(?: v| version)?(?: 2 0)?"),
    ("epl-1.0", "eclipse", r"eclipse public license(?: v| version)? ?1(?: 0)?"),
    ("epl-2.0", "eclipse", r"eclipse public license(?: v| version)? ?2(?: 0)?"),
    ("eupl-1.2", "european union public", r"european union public licen[cs]e(?: v| version)?(?: 1 [0-2])?"),
    ("gfdl", "free documentation", r"(?:gnu )?free documentation license(?: v| version)?(?: 1 [1-3])?"),
    ("gpl-2", "general public", r"(?<!affero )(?<!lesser )(?:gnu )?general public license(?: v| version)? ?2(?: 0)?"),
    ("gpl-3", "general public", r"(?<!affero )(?<!lesser )(?:gnu )?general public license(?: v| version)? ?3(?: 0)?"),
    ("isc", "isc license", r"isc license"),
    ("lgpl-2.1", "general public", r"(?:gnu )?(?:lesser|library) general public license(?: v| version)? ?2(?: [01])?"),
    ("lgpl-3", "general public", r"(?:gnu )?lesser general public license(?: v| version)? ?3(?: 0)?"),
    ("lppl", "latex project", r"latex project public license(?: v| version)?(?: 1 3c?)?"),
    ("mit", "mit license", r"(?:the )?mit license"),
    ("mit-0", "mit no attribution", r"mit no attribution(?: license)?"),
    ("mpl-1.1", "mozilla", r"mozilla public license(?: v| version)? ?1(?: 1)?"),
    ("mpl-2.0", "mozilla", r"mozilla public license(?: v| version)? ?2(?: 0)?"),
    ("ms-pl", "microsoft public", r"microsoft public license"),
    ("ncsa", "ncsa open source license", r"(?:university of illinois )?ncsa open source license"),
    ("odbl", "open database", r"open (?:data commons open )?database license(?: v| version)?(?: 1 0)?"),
    ("ofl-1.1", "open font", r"(?:sil )?open font license(?: v| version)?(?: 1 1)?"),
    ("openssl", "openssl license", r"openssl license"),
    ("osl-3.0", "open software", r"open software license(?: v| version)?(?: 3 0)?"),
    ("postgresql", "postgresql license", r"postgresql license"),
    ("psf-2.0", "python software", r"python software foundation license(?: v| version)?(?: 2)?"),
    ("public-domain", "public domain", r"(?:in|into|to) the public domain"),
    ("sspl-1.0", "server side public", r"server side public license(?: v| version)?(?: 1)?"),
    ("unlicense", "unlicense", r"unlicense"),
    ("upl-1.0", "universal permissive", r"universal permissive license(?: v| version)?(?: 1 0)?"),
    ("vim", "vim license", r"vim license"),
    ("wtfpl", "wtfpl", r"wtfpl(?: license)?"),
    ("zlib", "zlib", r"zlib license"),
)

# Names without a version, abbreviations and identifiers.
_V = r"(?: licen[cs]e)? ?(?:v |v|version )?"
_LATER = r"(?: only| or later| or newer)?"
SHORT_NAMES = (
    ("0bsd", " bsd 0", r"bsd 0 clause(?: license)?"),
    ("afl-3.0", " afl", rf"afl{_V}3 0"),
    ("afl", "academic free license", r"academic free license"),
    ("agpl-3", " agpl", rf"(?:gnu )?agpl{_V}3(?: 0)?{_LATER}"),
    ("agpl", " agpl", r"(?:gnu )?agpl(?: licen[cs]e)?"),
    ("agpl", "affero", r"(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("apache-1.1", "apache", r"apache 1 1(?: licen[cs]e)?(?! [0-9])"),
    ("apache-2", "apache", r"apache ?(?:v |v|version )?2 0(?: licen[cs]e)?(?! [0-9])"),
    ("apache-2", "apache", r"apache ?(?:v |v|version )?2 licen[cs]e"),
    ("apache-2", " asl 2", r"asl 2 0"),
    ("apache", "apache", r"apache(?: software)? licen[cs]e"),
    ("apsl-2.0", "apple public source", r"apple public source license(?: v| version)?(?: 2 0)?"),
    ("artistic", "artistic license", r"artistic license"),
    ("artistic-2", "artistic 2", r"artistic 2 0"),
    ("beerware", "beerware", r"beerware(?: license)?"),
    ("bsd", " bsd", r"bsd(?: style| type| like)? licen[cs]ed?"),
    ("bsd-2-clause", "two clause bsd", r"two clause bsd(?: license)?"),
    ("bsd-3-clause", "three clause bsd", r"three clause bsd(?: license)?"),
    ("bsd-4-clause", "four clause bsd", r"four clause bsd(?: license)?"),
    ("bsl-1.0", "boost", r"boost license"),
    ("bsl-1.0", " bsl 1 0", r"bsl 1 0"),
    ("busl-1.1", " busl", r"busl(?: 1 1)?"),
    ("busl-1.1", " bsl 1 1", r"bsl 1 1"),
    ("cc", "creative commons license", r"creative commons license"),
    ("cc0", "creative commons", r"creative commons (?:cc0|zero)(?: 1 0)?(?: universal)?"),
    ("cc0", " cc zero", r"cc zero"),
    ("cc-by", "creative commons", r"creative commons by(?: [1-4] [05])?(?! nc| nd| sa)"),
    ("cc-by-nc", "creative commons", r"creative commons by nc(?: [1-4] [05])?(?! nd| sa)"),
    ("cc-by-nc-nd", "creative commons", r"creative commons by nc nd(?: [1-4] [05])?"),
    ("cc-by-nc-sa", "creative commons", r"creative commons by nc sa(?: [1-4] [05])?"),
    ("cc-by-nd", "creative commons", r"creative commons by nd(?: [1-4] [05])?"),
    ("cc-by-sa", "creative commons", r"creative commons by sa(?: [1-4] [05])?"),
    ("cddl-1.0", " cddl", r"cddl(?: v| version)?(?: 1 [01])?"),
    ("commons-clause", "commons clause", r"commons clause(?: license)?(?: condition)?"),
    ("cpal-1.0", "common public attribution", r"common public attribution license(?: v| version)?(?: 1 0)?"),
    ("curl", "curl license", r"curl license"),
    ("elastic-2.0", "elastic license", r"elastic license(?: v| version)? ?(?:2(?: 0)?)?"),
    ("epl-1.0", " epl", r"epl(?: ?v1(?: 0)?| 1 0)"),
    ("epl-2.0", " epl", r"epl(?: ?v2(?: 0)?| 2 0)"),
    ("epl", "eclipse public license", r"eclipse public license"),
    ("eupl-1.2", " eupl", r"eupl ?(?:v |v|version )?(?:1 [0-2])?"),
    ("gfdl", " gfdl", r"gfdl(?: v| version)?(?: 1 [1-3])?"),
    ("gfdl", " gnu fdl", r"gnu fdl(?: v| version)?(?: 1 [1-3])?"),
    ("gpl-1", " gpl", rf"(?:gnu )?gpl{_V}1(?: 0)?{_LATER}"),
    ("gpl-2", " gpl", rf"(?:gnu )?gpl{_V}2(?: 0)?{_LATER}"),
    ("gpl-3", " gpl", rf"(?:gnu )?gpl{_V}3(?: 0)?{_LATER}"),
    ("gpl", " gpl", r"(?:gnu )?gpl(?: licen[cs]ed?)?"),
    ("gpl", "general public", r"(?:gnu )?(?<!affero )(?<!lesser )(?<!library )general public licen[cs]e"),
    ("hpnd", "historical permission notice", r"historical permission notice and disclaimer"),
    ("ibmpl-1.0", "ibm public license", r"ibm public license(?: v| version)?(?: 1 0)?"),
    ("imagemagick", "imagemagick license", r"imagemagick license"),
    ("isc", "isc licensed", r"isc licensed"),
    ("json", "json license", r"json license"),
    ("lgpl-2.1", " lgpl", rf"(?:gnu )?lgpl{_V}2(?: [01])?{_LATER}"),
    ("lgpl-3", " lgpl", rf"(?:gnu )?lgpl{_V}3(?: 0)?{_LATER}"),
    ("lgpl", " lgpl", r"(?:gnu )?lgpl(?: licen[cs]ed?)?"),
    ("lgpl", "general public", r"(?:gnu )?(?:lesser|library) general public licen[cs]e"),
    ("libpng", "libpng license", r"libpng license"),
    ("lppl", " lppl", r"lppl(?: v| version)?(?: 1 [0-3]c?)?"),
    ("mit", "mit licen", r"mit licen[cs]ed?"),
    ("mit", "mit style licen", r"mit style licen[cs]ed?"),
    ("mit", "mit x11 licen", r"mit x11 licen[cs]ed?"),
    ("mit", "expat license", r"expat license"),
    ("mit-0", " mit 0 license", r"mit 0 license"),
    ("mpl-1.1", " mpl", rf"mpl{_V}1(?: [01])?"),
    ("mpl-2.0", " mpl", rf"mpl{_V}2(?: 0)?"),
    ("mpl", "mozilla public license", r"mozilla public license"),
    ("ms-pl", " ms pl", r"ms pl"),
    ("ms-rl", "microsoft reciprocal license", r"microsoft reciprocal license"),
    ("mulan-psl-2.0", "mulan p", r"mulan (?:psl|permissive software license)(?: ?v2| 2 0)?"),
    ("nasa-1.3", "nasa open source agreement", r"nasa open source agreement(?: 1 3)?"),
    ("odbl", " odbl", r"odbl(?: v| version)?(?: 1 0)?"),
    ("odc-by", "open data commons attribution", r"open data commons attribution license(?: 1 0)?"),
    ("ofl-1.1", " ofl", r"(?:sil )?ofl(?: v| version)?(?: 1 1)?"),
    ("ogl-3.0", "open government licence", r"open government licence(?: v| version)? ?(?:v?3(?: 0)?)?"),
    ("openldap", "openldap public license", r"openldap public license(?: v| version)?(?: 2 [0-8])?"),
    ("openrail", "openrail", r"(?:creativeml |bigscience |bigcode )?openrail(?: m)?(?: license)?"),
    ("osl-3.0", " osl 3 0", r"osl 3 0"),
    ("pddl", "public domain dedication and license", r"(?:open data commons )?public domain dedication and license"),
    ("php-3.01", "php license", r"php license(?: v| version)?(?: 3 01?)?"),
    ("polyform", "polyform", r"polyform (?:noncommercial|small business|shield|strict|free trial)(?: license)?(?: 1 0 0)?"),
    ("psf-2.0", " psf", r"psf(?: 2 0| license)"),
    ("public-domain", "public domain", r"public domain (?:dedication|work|software)"),
    ("qpl-1.0", " q public license", r"q public license(?: 1 0)?"),
    ("rpl-1.5", "reciprocal public license", r"reciprocal public license(?: 1 5)?"),
    ("ruby", "ruby license", r"ruby license"),
    ("sleepycat", "sleepycat license", r"sleepycat license"),
    ("sspl-1.0", " sspl", r"sspl(?: v1| 1 0)?"),
    ("ufl-1.0", "ubuntu font licen", r"ubuntu font licen[cs]e(?: 1 0)?"),
    ("w3c", "w3c software", r"w3c software(?: notice and| and document)? license"),
    ("wtfpl", "you want to public license", r"do what the (?:fuck|f) you want to public license"),
    ("x11", "x11 license", r"(?<!mit )x11 license"),
    ("zlib", "zlib libpng license", r"zlib libpng license"),
    ("zpl-2.1", "zope public license", r"zope public license(?: v| version)?(?: 2 [01])?"),
)

# Words that name a license only where the text says that they do.
GRANTED_NAMES = (
    ("apache", "apache"), ("artistic", "artistic"), ("bsd", "bsd"), ("bsl-1.0", "boost"), ("epl", "epl"), ("isc", "isc"),
    ("mit", "mit"), ("mpl", "mpl"), ("postgresql", "postgresql"), ("zlib", "zlib"),
)

# Sentences of license texts.
NOTICES = tuple(
    Rule(sentence, sentence, label, 1)
    for label, sentence in (
        ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
        ("mit", "this permission notice shall be included in all copies or substantial portions of the software"),
        ("mit", "the software is provided as is without warranty of any kind express or implied"),
        ("bsl-1.0", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
        ("isc", "permission to use copy modify and or distribute this software for any purpose"),
        ("isc", "permission to use copy modify and distribute this software for any purpose"),
        ("bsd", "redistribution and use in source and binary forms with or without modification"),
        ("bsd", "redistributions of source code must retain the above copyright notice"),
        ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
        ("bsd-3-clause", "contributors may be used to endorse or promote products derived from this software"),
        ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
        ("unlicense", "this is free and unencumbered software released into the public domain"),
        ("unlicense", "anyone is free to copy modify publish use compile sell or distribute this software"),
        ("zlib", "this software is provided as is without any express or implied warranty"),
        ("zlib", "the origin of this software must not be misrepresented"),
        ("zlib", "altered source versions must be plainly marked as such"),
        ("apache-2", "you may not use this file except in compliance with the license"),
        ("apache-2", "software distributed under the license is distributed on an as is basis"),
        ("gpl", "you should have received a copy of the gnu general public license"),
        ("lgpl", "you should have received a copy of the gnu lesser general public license"),
        ("agpl", "you should have received a copy of the gnu affero general public license"),
        ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0"),
        ("mpl-1.1", "the contents of this file are subject to the mozilla public license version 1 1"),
        ("perl", "under the same terms as perl itself"),
        ("json", "the software shall be used for good not evil"),
        ("fsfap", "copying and distribution of this file with or without modification are permitted in any medium without royalty"),
        ("beerware", "you can buy me a beer in return"),
        ("proprietary", "unauthorized copying of this file via any medium is strictly prohibited"),
    )
) + (Rule("all rights reserved", "all rights reserved", "proprietary", 4),)

_GRANTED = r"(?:licen[cs]ed|released|distributed|redistributed|available|published|provided|offered|shared)"
_GRANT = rf"{_GRANTED} under(?: the| an?)?(?: terms(?: and conditions)? of)?(?: the| an?)?"


def _rules() -> list[Rule]:
    """Notices, then for every name: a grant, a document's own license line, an identifier tag, and the bare name."""
    rules = list(NOTICES)
    for label, name in GRANTED_NAMES:
        rules += [
            Rule(f"under {name}", rf"{_GRANTED} under {name}", label, 1),
            Rule(f"under the {name}", rf"{_GRANTED} under the {name}", label, 1),
            # In German, "mit" means "with".
            Rule(f"license {name}", rf"license {name}(?! de[mnr] | eine[mnr]? )", label, 2),
        ]
    for label, keyword, name in NAMES + SHORT_NAMES:
        rules += [
            Rule(keyword, rf"{_GRANT} {name}", label, 1),
            Rule(keyword, rf"license(?: is|d as)?(?: the)? {name}", label, 2),
            Rule(keyword, rf"spdx license identifier {name}", label, 1),
            Rule(keyword, name, label, 3),
        ]
    for label in dict.fromkeys(label for label, _, _ in NAMES + SHORT_NAMES):
        tag = label.replace("-", " ").replace(".", " ")
        rules.append(Rule(f"license identifier {tag}", rf"spdx license identifier {tag}(?: 0)?(?: only| or later)?", label, 1))
    return rules


RULES = _rules()

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPAN = "struct<start: int, stop: int, label: string, priority: int>"


def plain_words(text: Column) -> Column:
    """A text as its lower-case words, each with a space before it and one more at the end."""
    lowered = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), lowered, F.lit(" ")), _BREAKS, " ")


def gate_terms(rules: list[Rule]) -> list[str]:
    """Fewest pieces of the rules' keywords of which every text with a match contains one."""
    # Most keywords hold this stem, so that one search does for all of them.
    pieces = {"licen" if "licen" in rule.keyword else rule.keyword for rule in rules}
    return sorted(p for p in pieces if not any(other in p for other in pieces - {p}))


def _word_count(words: Column) -> Column:
    """Words in a piece of ``plain_words`` output: every word has one space before it."""
    return F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit("")))


def _places(words: Column, pattern: Column) -> Column:
    """Word numbers at which ``pattern`` matches: the text is cut before each match, and words are summed."""
    pieces = F.split(words, F.concat(F.lit("(?= "), pattern, F.lit(" )")))
    # A match at the very beginning makes no cut.
    first = F.when(F.rlike(words, F.concat(F.lit("^ "), pattern, F.lit(" "))), F.array(F.lit(0))).otherwise(
        F.array().cast("array<int>")
    )
    sums = F.aggregate(
        F.slice(pieces, 1, F.size(pieces) - 1),
        F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("all")),
        lambda so_far, piece: F.struct(
            (so_far.at + _word_count(piece)).alias("at"), F.array_append(so_far.all, so_far.at + _word_count(piece)).alias("all")
        ),
    )
    return F.concat(first, sums["all"])


def _detections(words: Column, rules: list[Rule]) -> Column:
    """All matches of all rules whose keyword occurs, as spans of words."""
    # One constant: a column per rule would take longer to build than many scans.
    table = F.from_json(
        F.lit(json.dumps([rule._asdict() for rule in rules])),
        "array<struct<keyword: string, pattern: string, label: string, priority: int>>",
    )
    near = F.filter(table, lambda r: F.contains(words, r.keyword))

    def spans(rule: Column) -> Column:
        # Looking ahead finds overlapping matches too, at the same places as the cuts.
        matches = F.regexp_extract_all(words, F.concat(F.lit("(?=( (?:"), rule.pattern, F.lit(")) )")), F.lit(1))
        return F.transform(
            F.arrays_zip(_places(words, F.concat(F.lit("(?:"), rule.pattern, F.lit(")"))).alias("start"), matches.alias("match")),
            lambda m: F.struct(
                m.start.alias("start"), (m.start + _word_count(m.match)).alias("stop"), rule.label.alias("label"),
                rule.priority.alias("priority"),
            ),
        )

    return F.flatten(F.transform(near, spans))


def _without_contained(spans: Column) -> Column:
    """Spans not inside another one of the same or a higher priority.

    In order of start (longest first), a span is inside an earlier one exactly
    when one of those reaches as far; only the furthest end per priority matters.
    """
    levels = range(1, 5)
    ordered = F.array_sort(
        spans,
        lambda a, b: F.when(a.start != b.start, a.start - b.start)
        .when(a.stop != b.stop, b.stop - a.stop)
        .when(a.priority != b.priority, a.priority - b.priority)
        .otherwise(F.when(a.label < b.label, -1).when(a.label > b.label, 1).otherwise(0)),
    )
    start = F.struct(F.array().cast(f"array<{_SPAN}>").alias("kept"), *[F.lit(0).alias(f"end{n}") for n in levels])

    def step(state: Column, span: Column) -> Column:
        reach = F.greatest(*[F.when(span.priority >= n, state[f"end{n}"]).otherwise(0) for n in levels])
        return F.struct(
            F.when(reach >= span.stop, state.kept).otherwise(F.array_append(state.kept, span)).alias("kept"),
            *[F.when(span.priority == n, F.greatest(state[f"end{n}"], span.stop)).otherwise(state[f"end{n}"]).alias(f"end{n}")
              for n in levels],
        )

    return F.aggregate(ordered, start, step)["kept"]


def scan_licenses(docs: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``doc_id, n_words, base, detections`` for every row of ``docs`` (``doc_id, text``).

    ``base`` lists every place (word number and label) where a phrase of
    ``BASE_PHRASES`` stands; ``detections`` the spans of words that ``rules``
    find, with label and priority, without those inside another.  Both are
    empty for null and wordless texts.  Words are runs of letters, digits and
    non-ASCII characters, A-Z in lower case.
    """
    # The one-element explode keeps the words from being worked out again for every use.
    rows = docs.select("doc_id", F.explode(F.array(plain_words(F.col("text")))).alias("words"))
    words = F.col("words")
    place = "array<struct<start: int, label: string>>"

    def phrase_places(phrase: str, label: str) -> Column:
        marked = F.transform(_places(words, F.lit(phrase)), lambda at: F.struct(at.alias("start"), F.lit(label).alias("label")))
        return F.when(F.contains(words, F.lit(f" {phrase} ")), marked).otherwise(F.array().cast(place))

    base = [phrase_places(phrase, label) for phrase, label in BASE_PHRASES.items()]
    rules = rules or RULES
    worth_it = reduce(or_, [F.contains(words, F.lit(term)) for term in gate_terms(rules)])
    found = F.when(worth_it, _without_contained(_detections(words, rules)))
    return rows.select(
        "doc_id",
        F.greatest(_word_count(words) - 1, F.lit(0)).cast("long").alias("n_words"),
        F.concat(*base).alias("base"),
        F.coalesce(found, F.array().cast(f"array<{_SPAN}>")).alias("detections"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every row of ``documents``.

    ``score`` is 0 without a detection, and higher the stronger the best rule that matched.
    """
    found = scan_licenses(read_table(spark, tables_dir, "documents"))
    base_labels = F.transform("base", lambda b: b.label)
    all_labels = F.concat(base_labels, F.transform("detections", lambda d: d.label))
    best = F.array_min(F.transform("detections", lambda d: d.priority))
    starts = F.transform("base", lambda b: b.start.cast("long"))
    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(all_labels)), ",").alias("labels"),
        F.when(F.size("base") > 0, 1.0).otherwise(F.coalesce(1.25 - best * 0.25, F.lit(0.0))).alias("score"),
        "detections",
    )
