"""Token alignment, removal of common lines and fill-in-the-middle examples against plain
versions. All texts are made up for the tests."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
import sentencepiece
from tokenizers import Tokenizer

from wholesail.llm.alignment import align_tokens, common_ends
from wholesail.llm.fill_middle import SkipList, fill_in_middle, restored, units_of
from wholesail.llm.line_dedup import drop_common_lines
from wholesail.llm.tokens import read_definition, token_bytes, tokenizer_path

TEXTS = [None, "", " ", "a", "tokenization of étés, 東京 \U0001f600\n\n  x", "<|endoftext|> and <s> stay text", "tokenization tokenization",
         "it's 12300 (x)…\t\x00", "<P>marked", "word " * 400]


@pytest.fixture(scope="module")
def docs(spark):
    """With repeated rows, a row without an id, and columns whose names the operators use."""
    rows = [(i, t, i, "b") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "a", 0, "b")], "doc_id long, text string, n long, batch string").repartition(3)


def test_common_ends_at_every_piece_size():
    rng = np.random.default_rng(2)
    for piece in (1, 2, 3, 7, 100):
        for _ in range(60):
            a, b = (np.flatnonzero(rng.random(40) < p) for p in rng.random(2))
            at_a, at_b = common_ends(a, b, piece)
            assert a[at_a].tolist() == b[at_b].tolist() == sorted(set(a.tolist()) & set(b.tolist()))


def test_alignment(docs):
    byte, model = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    a_tokens, b_tokens = Tokenizer.from_file(byte), sentencepiece.SentencePieceProcessor(model_file=model)
    a_tokens.encode_special_tokens = True
    text_a = token_bytes(read_definition(byte))
    text_b = {i: bytes([int(p[3:5], 16)]) if b_tokens.is_byte(i) else p.replace("▁", " ").encode()
              for i in range(b_tokens.get_piece_size()) for p in [b_tokens.id_to_piece(i)]}
    groups, links = {}, {}
    for i, text in [*enumerate(TEXTS), (None, "a")]:
        a = a_tokens.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_tokens.encode(text) if text else []
        if b"".join(text_b[t] for t in b) != (" " + text if text else "").encode():
            a, b = [], []
        groups[i], links[i], held = [], [], ([], [])
        done = [0, 0]
        while a or b:
            side = int(done[0] > done[1])
            token = (a, b)[side].pop(0)
            held[side].append(token)
            done[side] += len((text_a, text_b)[side][token])
            if done[0] == done[1]:
                groups[i].append("|".join(",".join(map(str, ids)) for ids in held))
                links[i].append((held[0][-1], held[1][-1]))
                held = ([], [])
    count = Counter(pair for pairs in links.values() for pair in pairs)
    best = {b: max(n for (_, other), n in count.items() if other == b) for _, b in count}
    with open(model, "rb") as f:
        rows = align_tokens(docs, read_definition(byte), f.read()).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        own = links[r.doc_id]
        assert r.groups == ";".join(groups[r.doc_id]) and r.n_groups == r.n_links == len(own)
        assert (r.n_best, r.count_sum) == (sum(count[p] == best[p[1]] for p in own), sum(count[p] for p in own))
        assert (r.n_a, r.n_b) == tuple(sum(len(g.split("|")[side].split(",")) for g in groups[r.doc_id]) for side in (0, 1))


def test_common_lines(spark):
    long, other = "This Line Is Licence Text of More than Forty Characters É", "Only four documents hold this long line, so it stays."
    texts = {i: f"own {i}\n \t{long}\r\n{long.upper().replace('É', 'É')}\nshort" for i in range(5)} | {9: long + "\n" + long}
    texts |= {i: other for i in range(20, 24)} | {30: None, 31: "", 32: "\n", 33: long.replace("É", "é")}
    holds = defaultdict(set)
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\r\v\f"))
    for i, t in texts.items():
        for line in (t or "").split("\n"):
            holds[key(line)].add(i)
    docs = spark.createDataFrame([*((i, t, 1) for i, t in texts.items()), (None, long, 1)], "doc_id long, text string, a int").repartition(4)
    for r in drop_common_lines(docs).collect():
        if r.doc_id is None:
            assert (r.text, r.n_dropped) == (long, 0)
            continue
        lines = (texts[r.doc_id] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(holds[key(x)]) < 5 or max(holds[key(x)]) == r.doc_id]
        assert (r.text, r.n_lines, r.n_dropped) == ("\n".join(kept), len(lines), len(lines) - len(kept))


def test_skip_list_finds_every_unit():
    text = "ein zwei  drei, vier " * 40
    for pattern in (None, regex.compile(r"\S+\s*")):
        lengths = units_of(text, pattern)
        places, found = np.concatenate([[0], np.cumsum(lengths)]), SkipList(lengths)
        assert [found.place(rank) for rank in range(found.n + 1)] == places.tolist() and places[-1] == len(text)


@pytest.mark.parametrize("unit", [None, r"\S+\s*"])
def test_fill_in_middle_round_trip(spark, docs, unit):
    many = docs.select("doc_id", "text").union(spark.range(100, 400).selectExpr("id", "concat('line ', id, '\\n<x> é', id)"))
    texts = {r.doc_id: r.text or "" for r in many.collect()}
    rows = fill_in_middle(many, unit=unit).select("*", restored().alias("restored")).collect()
    assert {r.form for r in rows} == {"psm", "spm", "plain"}
    for r in rows:
        text = texts[r.doc_id]
        assert r.restored == text
        if r.form != "plain":
            a, b = r.prefix_chars, r.prefix_chars + r.middle_chars
            order = f"<P>{text[:a]}<S>{text[b:]}" if r.form == "psm" else f"<S>{text[b:]}<P>{text[:a]}"
            assert r.output == f"{order}<M>{text[a:b]}"


def test_empty_tables(docs):
    none = docs.limit(0)
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        aligned = align_tokens(none, read_definition(tokenizer_path("byte_bpe_50k.json")), f.read())
    assert aligned.isEmpty() and drop_common_lines(none).isEmpty() and fill_in_middle(none).isEmpty()
