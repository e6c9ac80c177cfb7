"""Ranked search, exact copies and linked tokens against plain Python on small
invented rows: nulls, empty texts, repeated rows, ties and very long texts."""

import hashlib
import math
import os
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimscope.llm import ranked_search
from claimscope.llm.exact_copies import exact_copies
from claimscope.llm.jobs import vocabulary
from claimscope.llm.ranked_search import ranked_documents
from claimscope.llm.token_links import token_links

WORDS = ["claim", "Flood", "Été", "naïve", "car", "ice", "x1", "hail", "roof", "fire", "of", "the", "日本", "a", "B2", "zinc"]


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n, p=np.arange(1, 17) / 136))


def frame(spark, texts, ids=None):
    """Documents with columns whose names the operators use inside as well."""
    rows = [(k, t, "x", 1) for k, t in zip(ids or range(len(texts)), texts)]
    return spark.createDataFrame(rows, "doc_id int, text string, hash string, size int")


@pytest.fixture(scope="module")
def texts():
    own = [prose(n, k) for k, n in enumerate([1, 2, 5, 9, 30, 30, 80, 200] * 25)]
    return [*own, own[7], own[7] + " ", own[9].upper(), None, None, "", " ", "...", "a-b,c\n\n  d", prose(40_000, 5),
            "<|endoftext|> <s></s> <0x0A>", "tab\tnul\x00 end", "a▁b", "ﬁ ｆｕｌｌ é é 🙂🙂", "z" * 5000, own[7]]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))


def ranking(texts, items, k=10):
    counts = [Counter(terms(t)) for t in texts]
    sizes = [sum(c.values()) for c in counts]
    n_docs, tokens = sum(n > 0 for n in sizes), sum(sizes)
    found = []
    for item_id, text in items:
        own = set(terms(text))
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in c for c in counts) + 1))) for t in own}
        scores = []
        for doc_id, (c, n) in enumerate(zip(counts, sizes)):
            m = 10 + 90 * n * n_docs // tokens
            scores.append((-sum(weight[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in own if t in c), doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1) if score < 0]
    return found


@pytest.mark.parametrize("leaf", [1, 7, 1000])
def test_ranked_search_equals_scoring_every_document(spark, texts, leaf, monkeypatch):
    monkeypatch.setattr(ranked_search, "LEAF", leaf)
    items = [*enumerate(["roof fire of the CLAIM", "zinc", "Été日本 naïve, naïve", "unheard words", "", "!", prose(3000, 1)]), (7, None)]
    queries = spark.createDataFrame(items, "item_id int, text string")
    for docs in (frame(spark, texts).coalesce(1), frame(spark, texts).repartition(5)):
        assert sorted(tuple(r) for r in ranked_documents(docs, queries).collect()) == ranking(texts, items)


def test_search_prunes_documents_that_share_only_common_terms():
    rare = np.arange(8)
    weights = np.array([5000] * 8 + [10] * 100)
    rows = np.repeat(np.arange(4000), 20)
    terms = np.random.default_rng(1).integers(8, 108, (4000, 20))
    terms[::997, :8] = rare
    terms = np.sort(terms, axis=1)
    tree = ranked_search.BallTree(np.arange(4000), rows, terms.ravel(), np.full(80_000, 1000), weights)

    class Counted:
        """Counts the leaves that are scored."""
        values, leaves = tree.values, 0

        def __getitem__(self, part):
            self.leaves += 1
            return self.values[part]

    tree.values = Counted()
    found = tree.search(rare, weights, {}, 5)
    assert sorted(found) == [0, 997, 1994, 2991, 3988] and tree.values.leaves < 20


def test_repeated_ids_rank_once_and_texts_of_one_item_are_one_query(spark):
    docs = frame(spark, ["roof", "roof", "fire roof", "hail"], [5, 5, 5, 6])
    queries = spark.createDataFrame([(1, "roof"), (1, "fire"), (None, "hail")], "item_id int, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in ranked_documents(docs, queries).orderBy("item_id").collect()] == [(None, 1, 6), (1, 1, 5)]
    assert ranked_documents(docs.limit(0), queries).count() == ranked_documents(docs, queries.limit(0)).count() == 0


def test_exact_copies_equal_grouping_by_text(spark, texts):
    groups = {}
    for k, text in enumerate(texts):
        groups.setdefault(text or "", []).append(k)
    for beginning in (1, 128):
        got = {r["doc_id"]: tuple(r)[1:] for r in exact_copies(frame(spark, texts), beginning).collect()}
        assert got == {k: (own[-1], len(own), k == own[-1]) for own in groups.values() for k in own}
    repeated = frame(spark, ["a", "a", "b", "a", "c"], [1, 1, 1, 2, None])
    assert sorted(tuple(r) for r in exact_copies(repeated).collect()) == [(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, True)]
    assert exact_copies(repeated.limit(0)).count() == 0


def piece_model():
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def plain_alignment(texts):
    """Every token of one side held against every token of the other."""
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=piece_model())
    # How byte-level vocabularies write bytes: printable ones as they are, the others from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(k): k for k in plain} | {chr(256 + n): k for n, k in enumerate(k for k in range(256) if k not in plain)}

    def spans(tokens):
        ends = np.cumsum([len(x) for _, x in tokens]).tolist()
        return [(k, z - len(x), z) for (k, x), z in zip(tokens, ends)]

    each = []
    for text in texts:
        found_a = [(k, bytes(byte[c] for c in a.id_to_token(k))) for k in a.encode(" " + (text or ""), add_special_tokens=False).ids]
        found_b = [(k, bytes([int(p[3:5], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode())
                   for k, p in ((k, b.id_to_piece(k)) for k in b.encode(text or ""))]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(x for _, x in found_a) != whole or b"".join(x for _, x in found_b) != whole:
            each.append(None)
            continue
        in_a, in_b = spans(found_a), spans(found_b)
        links, j = [], 0
        for k, start, end in in_a:
            while in_b[j][2] <= start:
                j += 1
            i = j
            while i < len(in_b) and in_b[i][1] < end:
                links.append((k, in_b[i][0]))
                i += 1
        cuts = sorted({z for *_, z in in_a} & {z for *_, z in in_b})
        groups = [[[], []] for _ in cuts]
        for side, tokens in enumerate((in_a, in_b)):
            at = 0
            for k, _, end in tokens:
                while cuts[at] < end:
                    at += 1
                groups[at][side].append(str(k))
        each.append((len(in_a), len(in_b), groups, links))
    counts = Counter(link for x in each if x for link in x[3])
    best = Counter()
    for (_, k), n in counts.items():
        best[k] = max(best[k], n)
    return [(0,) * 6 + ("",) if x is None else (
        x[0], x[1], len(x[2]), len(x[3]), sum(counts[link] == best[link[1]] for link in x[3]), sum(counts[link] for link in x[3]),
        hashlib.sha256(";".join("|".join(map(",".join, g)) for g in x[2]).encode()).hexdigest()) for x in each]


@pytest.mark.parametrize("share", [2e-6, 0.01])
def test_linked_tokens_equal_a_plain_alignment(spark, texts, share, monkeypatch):
    monkeypatch.setattr("claimscope.llm.token_links.FREQUENT_SHARE", share)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_links(frame(spark, texts), vocabulary(), piece_model()).collect()}
    assert [got[k] for k in range(len(texts))] == plain_alignment(texts)


def test_linked_tokens_of_empty_tables_and_texts(spark):
    docs = frame(spark, ["", None])
    assert [tuple(r) for r in token_links(docs, vocabulary(), piece_model()).orderBy("doc_id").collect()] == [(k, 0, 0, 0, 0, 0, 0, "") for k in (0, 1)]
    assert token_links(docs.filter(F.lit(False)), vocabulary(), piece_model()).count() == 0
