"""Operators that look at one text at a time. All texts here are made up for the tests."""

import json
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from chronoline.llm import chat, decontamination, licenses, main_text, packing, quality, token_files, warc
from chronoline.llm.token_ids import Encoder, tokenizer_file
from chronoline.llm.words import split_words
from tests.support import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
ODD_TEXTS = [
    "", " ", "...", "a  b   c\n  d \x1c,\x1d x z  ", "<|endoftext|> é ΣΑΣ Σ'S 'll it's.", "  \n\n", "a\x85\x85b",
    "don't,no. yes.\nNo é.é. a.b", "x" * 50_000 + " y", "Straße, İx　und so",
]


def words_of(text):
    return WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def documents(spark, texts, extra=True):
    """Rows numbered from 1, with columns that clash with names operators return."""
    rows = [(i, text, 0.5, "x") for i, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, spans string")


def test_words_match_the_pattern():
    found = split_words(ODD_TEXTS)
    expected = [words_of(text) for text in ODD_TEXTS]
    assert np.diff(found.bounds).tolist() == [len(words) for words in expected]
    codes = {}
    for code, word in zip(found.codes.tolist(), sum(expected, [])):
        assert codes.setdefault(word, code) == code
    assert len(set(codes.values())) == len(codes)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_gives_the_tokenizers_ids(name):
    plain = Tokenizer.from_str(tokenizer_file(name))
    encoder = Encoder(tokenizer_file(name))
    for _ in range(2):  # the second time from memory
        for text, ids in zip(ODD_TEXTS, encoder.encode(ODD_TEXTS)):
            assert np.frombuffer(ids, "<u4").tolist() == plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "lower case"])
def test_encoder_agrees_wherever_texts_can_be_cut(name):
    source = tokenizer_file("byte_bpe_50k.json" if name == "lower case" else name)
    if name == "lower case":  # a tokenizer of another kind
        source = json.dumps(json.loads(source) | {"normalizer": {"type": "Lowercase"}})
    parts = [
        "a", "The", "word", "'s", "'", "“", " ", " ", "  ", "\n", "\n", "\n\n", "\t", "\r\n", "\xa0", "\x85", "\u2003", "\u3000", ".",
        ",", "|", "<|ENDOFTEXT|>", "<|endoftext|>", "12", "é", "×", "÷", "ÿ", "\u0301", "\u0338", "=", "ж", "日本", "Σ", "😀", "\x1c", "#",
    ]
    rng = np.random.default_rng(4)
    texts = ["".join(rng.choice(parts, n)) for n in rng.integers(0, 12, 4000)]
    expected = Tokenizer.from_str(source).encode_batch(texts, add_special_tokens=False)
    for text, ids, plain in zip(texts, Encoder(source).encode(texts), expected, strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == plain.ids, text


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_known_words_beside_other_signs_are_not_encoded_again(monkeypatch, name):
    encoder = Encoder(tokenizer_file(name))
    encoder.encode(["plain words here and some more plain words here"])
    asked, encode = [], encoder._piece_ids
    monkeypatch.setattr(encoder, "_piece_ids", lambda pieces: asked.extend(pieces) or encode(pieces))
    encoder.encode(["plain words; some words! more words) and words: words here? words### words\n"])
    assert not [piece for piece in asked if re.search("[a-z]", piece)]


def test_packing_places_every_id_once(spark):
    texts = [None, *ODD_TEXTS, "word " * 9000, "some more words " * 40]
    pieces = packing.pack_documents(documents(spark, texts), tokenizer_file("word_bpe_49k.json"), capacity=512).collect()
    encoder = Encoder(tokenizer_file("word_bpe_49k.json"))
    for doc_id, text in enumerate(texts, 1):
        mine = sorted((p for p in pieces if p.doc_id == doc_id), key=lambda p: p.start)
        whole = encoder.encode([text or ""])[0] + np.array([2], "<u4").tobytes()
        assert b"".join(bytes(p.ids) for p in mine) == whole
        assert all(p.doc_tokens == len(whole) // 4 for p in mine)
    for sequence in {p.sequence_id for p in pieces}:
        end = 0
        for piece in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert piece.offset == end
            end += piece.length
        assert end <= 512


def test_window_filling_is_optimal():
    rng = np.random.default_rng(1)
    for _ in range(200):
        lengths = rng.integers(1, 30, rng.integers(1, 9)).tolist()
        counts = {n: lengths.count(n) for n in lengths}
        taken = packing.fill_window(counts, 40)
        rest = sorted(lengths)
        longest = rest.pop()
        sums = {0}
        for n in rest:
            sums |= {s + n for s in sums}
        assert all(taken[n] <= counts[n] for n in taken)
        assert sum(n * c for n, c in taken.items()) == longest + max(s for s in sums if s <= 40 - longest)


def test_token_codes_round_trip():
    rng = np.random.default_rng(2)
    for ids in (
        np.zeros(0, np.uint64), np.zeros(1000, np.uint64), rng.integers(0, 50_257, 5000, dtype=np.uint64),
        rng.integers(0, 2**63, 300, dtype=np.uint64),
        np.where(rng.random(3000) < 0.01, 2**62, rng.integers(0, 9, 3000)).astype(np.uint64),
    ):
        words, first_word, escaped, first_escape = token_files.encode_ids(ids)
        assert (token_files.decode_ids(words, escaped) == ids).all()
        for block, (word, escape) in enumerate(zip(first_word.tolist(), first_escape.tolist())):
            stop = int(first_word[block + 1]) if block + 1 < len(first_word) else len(words)
            part = token_files.decode_ids(words[word:stop], escaped[escape:])
            assert (part == ids[block * token_files.BLOCK : (block + 1) * token_files.BLOCK]).all()


def test_token_files_keep_order_and_ids(spark, scratch_dir):
    texts = [None, *ODD_TEXTS]
    path = os.path.join(scratch_dir, "tokens")
    token_files.write_token_files(documents(spark, texts), path, tokenizer_file("byte_bpe_50k.json"))
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    expected = Encoder(tokenizer_file("byte_bpe_50k.json")).encode([t or "" for t in texts])
    assert [bytes(r.ids) for r in rows] == [ids + np.array([2], "<u4").tobytes() for ids in expected]
    by_name = sorted(rows, key=lambda r: (r.file, r.start))
    assert [r.doc_id for r in by_name] == sorted(r.doc_id for r in rows)


def brute_passages(texts, items, window):
    windows = {}
    for item, text in items:
        words = words_of(text)
        for k in range(max(1, len(words) - window + 1)) if words else []:
            windows.setdefault(tuple(words[k : k + window]), set()).add(str(item))
    for text in texts:
        words, hit, found = words_of(text), set(), set()
        for k in range(len(words)):
            for n in range(1, window + 1):
                names = windows.get(tuple(words[k : k + n])) if k + n <= len(words) else None
                if names:
                    hit |= set(range(k, k + n))
                    found |= names
        yield len(words), hit, sorted(found)


@pytest.mark.parametrize("limit", [decontamination.BENCHMARK_CHARS, 60])
def test_benchmark_passages_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BENCHMARK_CHARS", limit)  # a small limit makes several passes
    rng = np.random.default_rng(3)
    draw = lambda n: " ".join(rng.choice(list("abc"), n))
    texts = [None, "", "A b, C", *[draw(n) for n in rng.integers(0, 60, 60)], draw(1500)]
    items = [(1, draw(9)), (2, draw(7)), (3, draw(5)), (4, "zz"), (5, None), (5, draw(8)), (6, "c b a c")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_benchmark_passages(documents(spark, texts), benchmark, 5).collect()}
    for doc_id, (n_words, hit, names) in enumerate(brute_passages(texts, items, 5), 1):
        row = found[doc_id]
        covered = {w for span in row.spans for w in range(span.start, span.stop)}
        assert (row.n_words, covered, row.items) == (n_words, hit, names)


@pytest.mark.parametrize("limit", [decontamination.BENCHMARK_CHARS, 10])
def test_benchmark_passages_of_rows_without_an_id_of_their_own(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "BENCHMARK_CHARS", limit)
    rows = [(None, "a b c d"), (None, "x"), (7, "e f g h i"), (7, "y z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "a b c"), (2, "e f g"), (3, "q r s")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark, 3).collect()
    assert sorted((r.doc_id or 0, r.n_words, r["items"]) for r in found) == [
        (0, 1, []), (0, 4, ["1"]), (7, 2, []), (7, 5, ["2"])
    ]


def test_license_places_and_containment(spark):
    texts = [
        None, "", "Under the MIT license under the MIT License!", "licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: Apache-2.0", "cc-by-nc 4.0", "no such thing",
    ]
    rows = {r.doc_id: r for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert [rows[i].n_words for i in range(1, 8)] == [len(words_of(t)) for t in texts]
    assert [tuple(b) for b in rows[3].base] == [(0, "mit"), (4, "mit")]
    assert [tuple(d) for d in rows[4].detections] == [(0, 9, "gpl-3", 1)]  # the name inside the grant is gone
    assert {d.label for d in rows[5].detections} == {"apache-2"}
    assert rows[6].base[0].label == "cc-by-nc"
    assert not rows[7].detections and not rows[1].detections


def test_license_rules_pass_their_own_gate(spark):
    texts = {
        "Released under the BSD 3-Clause": "bsd-3-clause", "simplified BSD": "bsd-2-clause",
        "This software is provided 'as-is', without any express or implied warranty.": "zlib",
    }
    rows = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [[d.label for d in r.detections] for r in rows] == [[label] for label in texts.values()]


def test_common_license_wordings(spark):
    texts = {
        "licensed under GPLv3": "gpl-3", "GPL-3.0": "gpl-3", "the LGPL": "lgpl", "MPL 2.0": "mpl-2.0", "Apache-2.0 license": "apache-2",
        "a BSD license": "bsd", "GNU General Public License": "gpl", "GNU Lesser General Public License": "lgpl",
        "GPL-2.0-or-later": "gpl-2", "License: MIT": "mit", "Released under MIT": "mit", "Apache 2.4.1 is a server": None,
        "die License mit der Nummer, mit 0 Fehlern": None,
    }
    rows = licenses.scan_licenses(documents(spark, list(texts))).orderBy("doc_id").collect()
    assert [{d.label for d in r.detections} for r in rows] == [{label} - {None} for label in texts.values()]
    for rule in licenses.RULES:
        assert any(term in rule.keyword for term in licenses.gate_terms(licenses.RULES))


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>t</title><script>var a = "</p>";</script></head><body><nav><a>Menu</a></nav>
      <div class="ad">Buy!</div><article><h1>Title &amp; more</h1><p>First <b>bold</b>\n line<br>goes on<p>Short.
      <aside>See also</aside><p>Last.</article><div id="comments"><p>Nice!</div><footer>&copy;</footer></body></html>"""
    assert main_text.main_text(page) == "Title & more\nFirst bold line goes on\nShort.\nLast."
    assert main_text.main_text("") == ""
    assert main_text.main_text("<p>unclosed <div") != ""


def test_scripts_end_after_letters_that_grow_in_lower_case():
    page = "<article><p>\u0130\u0130</p><script>var a = '<p>';</SCRIPT><p>Text</p></article>"
    assert main_text.main_text(page) == "\u0130\u0130\nText"


def test_unmarked_article_goes_on_after_adverts():
    first, last = "first part " * 20, "last " * 20
    between = '<ul class="share"><li>a</li></ul><div class="ad">b</div><div class="related">c</div>'
    page = f"<body><p>{first}</p>{between}<p>Short.</p>{between}<p>{last}</p>{between}<p>End of page</p></body>"
    assert main_text.main_text(page) == f"{first.strip()}\nShort.\n{last.strip()}"


def test_elements_that_hold_the_article_stay():
    text = "some text " * 20
    article = f"""<article><div class="entry-header"><h1>Title</h1></div><p>{text}</p>
      <section id="search"><h2 id="share">Search</h2></section><div class="widget ad">Buy!</div></article>"""
    expected = f"Title\n{text.strip()}\nSearch"
    for label in ("content has-sidebar", "content sidebar"):
        assert main_text.main_text(f'<p>Home</p><div class="{label}">{article}</div><footer>End</footer>') == expected
    assert main_text.main_text(f"<form><h1>Title</h1><p>{text}</p><nav>Menu</nav></form>") == f"Title\n{text.strip()}"
    # Comments may be marked as articles too.
    page = f"<h1>Title</h1><p>{text}</p><div class='comments'><article>Nice</article><article>Good</article></div>"
    assert main_text.main_text(page) == f"Title\n{text.strip()}"


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "u", "<p>text</p>")], "page_id long, url string, html string")
    rows = {r.page_id: r for r in main_text.extract_main_text(pages).collect()}
    assert (rows[1].text, rows[1].n_chars, rows[2].text) == ("", 0, "text")


def test_archives_round_trip(spark, scratch_dir):
    pages = ["a\r\n\r\nb\r\n\r\n\r\n\r\n", None, "\r\n\r\n", "\r\n", "\r", "é" * 200, "é" * 200, "a\r\n\r"]
    rows = [(i, f"http://x.example/{i}", page) for i, page in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    for name, part in (("full", table), ("empty", table.limit(0))):
        warc.archive_pages(part, f"{scratch_dir}/{name}")
        warc.normalise_archives(spark, f"{scratch_dir}/{name}", f"{scratch_dir}/{name}-records")
    assert warc.read_archives(spark, f"{scratch_dir}/empty-records").count() == 0
    found = {r.page_id: r for r in warc.read_archives(spark, f"{scratch_dir}/full-records").collect()}
    assert (found[6].warc_type, found[6].refers_to, found[6].payload_bytes) == ("revisit", 5, 400)
    for i, page in enumerate(pages):
        if i != 6:
            assert bytes(found[i].payload).decode() == (page or "")
    # Every record can be reached and inflated alone, and together they are one valid gzip file.
    folder = f"{scratch_dir}/full-records/part=archive"
    data = b"".join(open(os.path.join(folder, f), "rb").read() for f in os.listdir(folder) if f.startswith("part-"))
    members = 0
    while data:
        member = zlib.decompressobj(31)
        assert member.decompress(data).startswith(b"WARC/1.1") and member.eof
        data, members = member.unused_data, members + 1
    assert members == len(pages)


def test_quality_on_held_out_documents(spark):
    rows = quality.document_quality(spark, data_dir("sf0.01"))
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet")
    judged = rows.filter("held_out").join(labels, "doc_id").select("predicted", "quality").collect()
    assert len(judged) > 50
    assert np.mean([r.predicted == r.quality for r in judged]) > 0.95


def test_quality_without_labels(spark):
    none = spark.createDataFrame([], "doc_id long, quality int")
    docs = documents(spark, [None, "", "text"])
    assert [r.score for r in quality.score_quality(docs, quality.train(docs, none)).collect()] == [0.5] * 3


def brute_cost(roles):
    """Least cost over all readings, by trying every one."""
    best = {chat.START: 0.0}
    for role in roles:
        after = {}
        for last, cost in best.items():
            for new, (more, _, _) in enumerate(chat.MOVES[role][last]):
                after[new] = min(after.get(new, 1e18), cost + more)
        best = after
    return min(best.values())


def test_role_repair_is_legal_and_the_same_in_parts(spark):
    rng = np.random.default_rng(4)
    names = ["user", "assistant", "system", "bot", None]
    rows = [(c, t, names[rng.integers(5)], f"text {t}") for c in range(4) for t in range(60)] + [(None, None, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    costs = []
    for part in (1024, 7):
        found = chat.repair_roles(turns, part_turns=part).collect()
        assert len(found) == len(rows)
        total = 0.0
        for conv in range(4):
            mine = sorted((r for r in found if r.conv_id == conv), key=lambda r: r.turn)
            roles = re.findall(r"<\|(system|user|assistant)\|>", "".join(r.rendered for r in mine))
            assert "system" not in roles[1:]
            assert all(a != b for a, b in zip(roles, roles[1:]))
            for r in mine:
                changed = r.role != r.repaired_role
                total += (r.action == "merge") + 3 * len(r.inserted) + changed * (2 if r.role in chat.ROLES else 1)
        costs.append(total)
    expected = sum(brute_cost([chat.ROLES.get(r[2]) for r in rows if r[0] == conv]) for conv in range(4))
    assert costs == [expected, expected]


def test_conversations_without_turn_numbers_are_worked_on_in_parts(spark):
    # Made-up turns: no ids and numbers, one number only, and equal rows.
    rng = np.random.default_rng(5)
    names = ["user", "assistant", "system", "bot"]
    rows = [(None, None, names[rng.integers(4)], f"text {i:03}") for i in range(200)]
    rows += [(1, 3, names[rng.integers(4)], f"text {i:03}") for i in range(200)] + [(2, 1, "user", "same")] * 100
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    keyed = turns.selectExpr("*", "coalesce(string(conv_id), '') conv", "coalesce(turn div 7, -1) part", "0L cut")
    cut = chat._cut_crowded(keyed, 7)
    assert cut.count() == len(rows)
    assert max(r["count"] for r in cut.groupBy(*chat.PART).count().collect()) <= 7
    whole, parts = (chat.repair_roles(turns, part_turns=n).collect() for n in (1024, 7))
    assert len(parts) == len(rows)
    for conv in (None, 1, 2):
        costs = []
        for found in (whole, parts):
            mine = [r for r in found if r.conv_id == conv]
            costs.append(
                sum((r.action == "merge") + 3 * len(r.inserted) + (r.role != r.repaired_role) * (2 if r.role in chat.ROLES else 1)
                    for r in mine)
            )
        ordered = sorted((r for r in rows if r[0] == conv), key=lambda r: (r[2], r[3]))
        assert costs == [brute_cost([chat.ROLES.get(r[2]) for r in ordered])] * 2
