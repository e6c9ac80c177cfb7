"""The language model against plain Python, other partitionings and odd documents."""

import re
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest

from claimscope.llm import language_model

SCHEMA = "doc_id bigint, text string"
NAMES = ["alpha", "Beta", "gamma,", "delta", "é", "zeta.", "eta", "THETA", "iota", "kappa"]


def invented(number: int, words: int) -> str:
    return " ".join(np.random.default_rng(number).choice(NAMES, words))


def read(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def test_base_columns_equal_plain_python(spark):
    rows = [(k, invented(k, 30) + f" only{k}") for k in range(40)]
    rows += [(40, None), (41, ""), (42, " \t\n"), (43, "never seen before alpha"), (44, "only3 only3")]
    held_out = {3, 7, 40, 42, 43, 44}
    docs = spark.createDataFrame(rows, SCHEMA)
    scored = language_model.language_model_scores(docs, docs.filter(~docs["doc_id"].isin(held_out))).collect()
    end = object()
    counts = Counter(w for k, text in rows if k not in held_out for w in [*read(text), end])
    total = sum(counts.values())
    assert {r["doc_id"] for r in scored} == {k for k, _ in rows}
    for r in scored:
        tokens = [*read(dict(rows)[r["doc_id"]]), end]
        base = sum(log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in tokens)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[w] > 0 for w in tokens), total)
        assert r["base_score"] == pytest.approx(base) and np.isfinite(r["score"]) and r["score"] < 0


def test_scores_do_not_depend_on_partitioning(spark):
    docs = spark.createDataFrame([(k, invented(k, 60)) for k in range(300)], SCHEMA)
    runs = []
    for parts in (1, 7):
        own = docs.repartition(parts, "text")
        counts = language_model.count_words(own)
        model = language_model.fit_language_model(own, counts, words_at_once=4000)
        runs.append({r["doc_id"]: r["score"] for r in language_model.score_documents(own, counts, model).collect()})
    assert runs[0] == pytest.approx(runs[1], rel=1e-3)


def test_no_training_documents(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, None)], SCHEMA)
    scored = language_model.language_model_scores(docs, docs.filter("false")).collect()
    assert {(r["doc_id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in scored} == {(1, 3, 0, 0), (2, 1, 0, 0)}
    assert language_model.language_model_scores(docs.filter("false"), docs).count() == 0


def test_windows_hold_every_symbol_once_and_long_documents_take_little_memory():
    rng = np.random.default_rng(5)
    documents = [rng.integers(0, 50, n).astype(np.int32) for n in [1_000_000, 1, 31, 32, 33, *rng.integers(1, 300, 400)]]
    found: dict[int, list] = {k: [] for k in range(len(documents))}
    tracemalloc.start()
    for before, fresh, symbols, owner, used in language_model.lanes(documents, 99, 256):
        for k in np.unique(owner[used]) if before.shape[1] > 1 else [0]:
            found[k].append(symbols[(owner == k) & used].astype(np.uint8))
        assert (fresh == (before == 99)).all()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all((np.concatenate(found[k]) == d).all() for k, d in enumerate(documents))
    assert peak < 100 << 20


def test_slopes_are_those_of_the_likelihood():
    rng = np.random.default_rng(2)
    network = language_model.Network(rng.integers(1, 90, 100).astype(float))
    network.flat += rng.normal(0, 0.1, len(network.flat)).astype(np.float32)
    documents = [rng.integers(0, 100, n).astype(np.uint16) for n in (5, 20, 31, 9, 12)]
    before, fresh, symbols, _, used = next(language_model.lanes(documents, network.start, 3))
    state = np.zeros((language_model.HIDDEN, 3), np.float32)
    slopes, _ = network.slopes(state, before, fresh, symbols, used)
    start = network.flat
    for name, (place, _) in network.places.items():
        along, found = np.zeros_like(start), []
        along[place] = np.sign(slopes[place])
        for step in (1e-3, -1e-3):
            network.flat = start + np.float32(step) * along
            found.append(network.log_likelihood(network.run(state, before, fresh), symbols, used).sum(dtype=float) / used.sum())
        assert (found[1] - found[0]) / 2e-3 == pytest.approx(np.abs(slopes[place]).sum(), rel=0.02), name


def test_training_lays_windows_out_once_a_pass(monkeypatch):
    passes, lanes = [], language_model.lanes
    monkeypatch.setattr(language_model, "lanes", lambda *a: passes.append(1) or lanes(*a))
    network = language_model.Network(np.ones(10))
    network.train([np.arange(10, dtype=np.uint16)] * 3, 0.01, least=4)
    assert len(passes) == 4


def test_only_frequent_words_are_found():
    rng = np.random.default_rng(4)
    words = np.unique(np.append(rng.integers(0, 2**64, 3000, dtype=np.uint64), np.arange(2**63, 2**63 + 40, dtype=np.uint64)))
    known = words[::2]
    for own in (known, known[:1], known[:0]):
        n = np.arange(1, len(own) + 1)
        model = language_model.LanguageModel(None, own, n, n + 1, 1, 1, 1, 0.5)
        place = {w: k for k, w in zip(n.tolist(), own.tolist())}
        asked = np.append(words, np.array([0, 2**64 - 1], np.uint64))
        counts, symbols = model.look_up(asked)
        assert counts.tolist() == [place.get(w, 0) for w in asked.tolist()]
        assert symbols.tolist() == [place[w] + 1 if w in place else language_model.RARE for w in asked.tolist()]
