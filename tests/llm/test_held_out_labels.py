"""What classifiers may learn from, and ids of added tokens, on invented documents."""

import os

import numpy as np
import pytest
import tokenizers
from pyspark.sql import functions as F

from claimscope.llm import contamination, packing
from claimscope.llm.jobs import added_tokens, vocabulary
from claimscope.llm.quality import fit_quality
from claimscope.llm.toxicity import fit_toxicity


@pytest.mark.parametrize("fit, label", [(fit_toxicity, "toxic"), (fit_quality, "quality")])
def test_labels_of_other_documents_change_nothing(spark, fit, label):
    # An invented word stands for an insult or for junk.
    words = np.array(["claim", "car", "roof", "hail", "fire", "storm", "paid", "late"])
    texts = [" ".join(np.random.default_rng(k).choice(words, 30)) + " zzbad" * (k % 4 == 0) for k in range(300)]
    docs = spark.createDataFrame([(k, t, "s", "en") for k, t in enumerate(texts)], "doc_id int, text string, source string, lang string")
    training = docs.filter("doc_id % 5 <> 0")

    def model(flipped):
        rows = [(k, int(k % 4 == 0) ^ int(flipped and k % 5 == 0)) for k in range(300)]
        found = fit(training, spark.createDataFrame(rows, f"doc_id int, {label} int"), per_class=30)
        return [np.asarray(v).tolist() for v in vars(found).values()]

    assert model(False) == model(True)


def test_added_tokens_have_their_own_ids(spark):
    texts = ["a<|endoftext|>b", "<|endoftext|>", " <|endoftext|> <|endoftext", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    plain = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = {k: [] for k in range(len(texts))}
    for r in packing.pack_sequences(docs, vocabulary(), added=added_tokens()).orderBy("doc_id", "start").collect():
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    assert list(found.values()) == [[*plain.encode(t, add_special_tokens=False).ids, 1] for t in texts]


def test_many_benchmark_texts_are_found_in_smaller_steps(spark, monkeypatch):
    texts = [" ".join(f"w{k * 7 + j}" for j in range(12)) for k in range(50)]
    docs = spark.createDataFrame([(k, f"so {t}. " * 2) for k, t in enumerate(texts)], "doc_id int, text string").coalesce(1)
    benchmark = docs.select(F.col("doc_id").alias("item_id"), F.expr("substring(text, 4, length(text) div 2 - 5)").alias("text"))
    found = []
    for at_once in (500, 1):
        monkeypatch.setattr(contamination, "ITEMS_AT_ONCE", at_once)
        monkeypatch.setattr(contamination, "BYTES_AT_ONCE", 8000)
        found.append(sorted(tuple(r) for r in contamination.benchmark_passages(docs, benchmark).collect()))
    assert found[0] == found[1] and {(r[0], r[1]) for r in found[0]} >= {(k, k) for k in range(50)}
    assert all(0.4 < r[5] < 0.5 for r in found[0])
