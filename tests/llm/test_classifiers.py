"""Tests for toxicity and language classifiers, covering held-out accuracy and edge cases."""

import re
import textwrap
import zlib
from collections import Counter
from dataclasses import replace
from itertools import accumulate
from math import exp, log
from statistics import fmean

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from starblend.llm import queries, texts, toxicity
from starblend.llm.language import (
    identify_language,
    keep_languages,
    train_language_model,
)
from starblend.llm.toxicity import (
    encode_word_prefix_sums,
    compressor,
    fit_sample,
    train_toxicity,
)
from tests.llm.corpus import (
    INSULTS,
    LONG_TEXT,
    make_documents_df,
    insulting,
    make_edge_case_tables,
    prose,
    read_rows,
    write_corpus,
)
from tests.support import assert_same_rows, make_df, collect_tuples


def is_held_out(doc_id):
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_toxicity_accuracy_on_held_out_labels(spark, large_dir):
    labels = dict(read_rows(large_dir, "labels", "doc_id", "toxic"))
    rows = queries.toxicity_scores(spark, large_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[1, 1] > 9 * confusion[1, 0]
        and confusion[0, 0] > 200 * confusion[0, 1]
    )


@pytest.mark.parametrize("folder", ["odd_corpus_dir", "empty_corpus_dir"])
def test_toxicity_handles_edge_case_rows(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = read_rows(data_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, is_held_out(doc_id), int(INSULTS[0] in (text or "")), True)
        for doc_id, text in rows
    ]
    scored_df = queries.toxicity_scores(spark, data_dir)
    assert_same_rows(
        scored_df.select("doc_id", "held_out", "predicted", col("score").between(0, 1)),
        expected,
    )


def test_toxicity_detects_unseen_inflections_but_not_mid_word_matches():
    train_texts = [
        *(insulting(n, 60) for n in range(40)),
        *(prose(n, 60) for n in range(100, 300)),
    ]
    model = fit_sample(pa.array(train_texts), np.arange(len(train_texts)) < 40)
    # These insults are synthetic test data.
    inflected = (
        f"numbskulls {prose(1, 25)} dimwitted {prose(2, 25)} numbskullery dimwits"
    )
    mid_word = f"benumbskulled {prose(1, 25)} undimwitted {prose(2, 25)} loaf"
    scores = model.scores(pa.array([inflected, mid_word])).to_pylist()
    assert scores[0] > 0.5 > scores[1]


DUPLICATED_TEXT = prose("copied", 80, "de")


@pytest.fixture(scope="module")
def model():
    train_texts = [
        *(insulting(n, 60) for n in range(30)),
        *(f"{DUPLICATED_TEXT} oaf {n}" for n in range(30)),
    ]
    train_texts += [f"{prose(n, 60)} kindly" for n in range(100, 300)]
    return fit_sample(pa.array(train_texts), np.arange(len(train_texts)) < 60)


def test_detects_toxic_passage_in_long_text_and_ignores_duplicated_training_text(model):
    def find_words_in(dictionary):
        words = {*INSULTS, "kindly", *DUPLICATED_TEXT.split(), *prose(0, 500).split()}
        return {
            word
            for word in words
            if encode_word_prefix_sums(f" {word} ".encode()) in dictionary
        }

    assert (
        find_words_in(model.dictionaries.toxic),
        find_words_in(model.dictionaries.ordinary),
    ) == (set(INSULTS), {"kindly"})
    inputs = [
        f"{LONG_TEXT} {insulting(7, 200)}",
        "OAF! Dimwit, numbskull.",
        LONG_TEXT,
        DUPLICATED_TEXT,
        None,
        "",
        "?!",
    ]
    scores = model.scores(pa.array(inputs)).to_pylist()
    assert min(scores[:2]) > 0.5 > max(scores[2:]) and scores[-3:] == [0, 0, 0]


def test_both_dictionaries_affect_score(model):
    def score(**overrides):
        ablated_model = replace(
            model, dictionaries=replace(model.dictionaries, **overrides)
        )
        return ablated_model.scores(pa.array(["kindly go away, numbskull"]))[0].as_py()

    assert score(ordinary=b"") > score() > score(toxic=b"") == 0


def reference_score(model, text):
    words = [word.encode() for word in re.findall(r"[^\W_]+", text.lower())]
    encoded = b"".join(
        b" " + bytes((total % 255 + 33) % 256 for total in accumulate(word))
        for word in words
    )
    lines = textwrap.wrap(
        " ".join("x" * len(word) for word in words), toxicity.WINDOW_BYTES - 1
    )
    offsets = [0, *accumulate(len(line) + 1 for line in lines)]
    excess_gains = []
    for window in (encoded[start:end] for start, end in zip(offsets, offsets[1:])):
        padded = window + b" " + bytes(63)
        toxic_size, ordinary_size = (
            len(compressor(dictionary).compress(padded))
            for dictionary in vars(model.dictionaries).values()
        )
        excess_gains.append(
            ordinary_size - toxic_size - model.gain_per_byte * len(window)
        )
    max_gain = max(
        sum(excess_gains[start:end])
        for end in range(len(offsets))
        for start in range(end + 1)
    )
    return max_gain and 1 / (
        1 + exp(-np.dot(model.weights, [1, max_gain**0.5, log(len(excess_gains))]))
    )


@pytest.mark.parametrize("block_bytes", [5, texts.BLOCK_BYTES])
def test_scores_match_reference_across_block_sizes(model, monkeypatch, block_bytes):
    for module in (texts, toxicity):
        monkeypatch.setattr(module, "BLOCK_BYTES", block_bytes)
    inputs = [
        f"{insulting(n, 9 * n, 'de')}. Kindly, {prose(n, 30)} DIMWITS" for n in range(9)
    ] + ["", prose(1, 50)]
    assert model.scores(pa.array(inputs)).to_pylist() == pytest.approx(
        [reference_score(model, text) for text in inputs]
    )


def test_training_handles_repetitive_texts():
    train_texts = pa.array(["you oaf " * 20] * 10 + ["nice day " * 20] * 10)
    assert all(
        0 <= score <= 1
        for score in fit_sample(train_texts, np.arange(20) < 10)
        .scores(train_texts)
        .to_pylist()
    )


@pytest.mark.parametrize("n_words", [2_000, 50_000])
def test_training_counts_each_document_once_regardless_of_length(n_words):
    train_texts = pa.array(
        [
            " ".join(f"numbskull{n}" for n in range(n_words)),
            *(prose(n, 3_000) for n in range(30)),
        ]
    )
    assert (
        encode_word_prefix_sums(b"numbskull")
        not in fit_sample(train_texts, np.arange(31) < 1).dictionaries.toxic
    )


@pytest.mark.parametrize("label", [True, False])
def test_single_class_training_yields_zero_score(label):
    assert fit_sample(pa.array(["you oaf"]), np.array([label])).scores(
        pa.array(["you oaf"])
    ).to_pylist() == [0]


@pytest.mark.parametrize(
    ("sample_rows", "sample_bytes", "n_drawn"), [(20, 10**6, 20), (1_000, 4_000, 40)]
)
def test_training_sample_respects_row_and_byte_limits(
    spark, monkeypatch, sample_rows, sample_bytes, n_drawn
):
    monkeypatch.setattr(
        toxicity,
        "fit_sample",
        lambda sample, is_toxic, _: (len(sample), is_toxic.sum()),
    )
    docs = make_documents_df(spark, [f"{number:0100d}" for number in range(200)])
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS toxic")
    assert train_toxicity(docs, labels, sample_rows, sample_bytes) == (
        n_drawn,
        n_drawn // 4,
    )


def test_held_out_labels_and_languages_do_not_affect_predictions(
    spark, odd_corpus_dir, tmp_path
):
    tables = make_edge_case_tables()
    tables["labels"] = [
        (doc_id, 1 if is_held_out(doc_id) else label)
        for doc_id, label in tables["labels"]
    ]
    tables["documents"] = [
        (*row[:2], "xx") if is_held_out(row[0]) else row for row in tables["documents"]
    ]
    relabeled_dir = write_corpus(tmp_path, tables)
    for query in (queries.toxicity_scores, queries.language_predictions):
        assert_same_rows(query(spark, relabeled_dir), query(spark, odd_corpus_dir))


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    true_langs = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    rows = queries.language_predictions(spark, sample_dir).collect()
    assert (
        fmean(row.lang_pred == true_langs[row.doc_id] for row in rows if row.held_out)
        > 0.98
    )


def test_language_is_undetermined_iff_text_has_no_letters(spark, corpus_dir):
    rows = read_rows(corpus_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, is_held_out(doc_id), not any(map(str.isalpha, text or "")), True)
        for doc_id, text in rows
    ]
    predictions_df = queries.language_predictions(spark, corpus_dir)
    assert_same_rows(
        predictions_df.selectExpr(
            "doc_id", "held_out", "lang_pred = 'und'", "score BETWEEN 0 AND 1"
        ),
        expected,
    )


def extract_ngrams(text):
    padded = (f" {word} " for word in text.lower().split())
    ngrams = (
        word[i : i + size]
        for word in padded
        for size in range(1, 5)
        for i in range(len(word) - size + 1)
    )
    return [ngram for ngram in ngrams if ngram != " "]


def test_posteriors_match_reference_naive_bayes(spark):
    train_rows = [("aa", "ab Abc a"), ("aa", "cab"), ("bb", "bcd éb")]
    model = train_language_model(
        make_df(spark, [*train_rows, (None, "zz")], "lang string, text string"),
        bucket_bits=20,
    )
    counts_by_lang = {
        lang: Counter(
            extract_ngrams(
                " ".join(text for label, text in train_rows if label == lang)
            )
        )
        for lang in ("aa", "bb")
    }
    vocab = set().union(*counts_by_lang.values())
    inputs = ["bc", "ÉB b", "a cd", "zz"]
    expected = []
    for text in inputs:
        scores = {}
        for (lang, counts), prior in zip(counts_by_lang.items(), (2 / 3, 1 / 3)):
            likelihoods = (
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * len(vocab))
                for ngram in extract_ngrams(text)
                if ngram in vocab
            )
            scores[lang] = prior * exp(sum(map(log, likelihoods)) / 4)
        expected.append(
            (
                max(scores, key=scores.get),
                pytest.approx(max(scores.values()) / sum(scores.values()), rel=1e-5),
            )
        )
    docs = make_documents_df(spark, inputs)
    predictions_df = docs.select(identify_language(model).alias("found"))
    assert (
        collect_tuples(predictions_df.select("found.lang", "found.score")) == expected
    )
    assert collect_tuples(keep_languages(docs, model, ["bb"], min_score=0.9)) == [
        (1, "ÉB b")
    ]


def test_breaks_ties_alphabetically_and_rejects_too_many_languages(spark):
    model = train_language_model(
        make_df(spark, [("b", "same"), ("a", "same")], "lang string, text string")
    )
    assert model.predict(pa.array(["same"])).to_pylist() == [
        {"lang": "a", "score": 0.5, "fit": pytest.approx(1)}
    ]
    with pytest.raises(ValueError, match="more than 256 languages"):
        train_language_model(spark.range(300).selectExpr("id AS lang", "'x' AS text"))


# Synthetic sentences in Russian, Arabic, Finnish, Greek and Korean, plus random keystrokes.
UNSEEN_LANGUAGE_TEXTS = [
    "Вчера мы долго гуляли по старому городу и говорили о том, как быстро меняется погода весной.",
    "ذهبنا أمس إلى السوق القديم واشترينا الخبز والفاكهة ثم عدنا إلى البيت قبل المساء.",
    "Kävelimme eilen pitkään vanhassa kaupungissa ja puhuimme siitä, kuinka nopeasti sää keväällä vaihtuu.",
    "Χθες περπατήσαμε πολύ στην παλιά πόλη και μιλήσαμε για τον καιρό της άνοιξης.",
    "어제 우리는 오래된 도시를 오랫동안 걸으며 봄 날씨에 대해 이야기했습니다.",
    "asdfgh jklqw zxcvbnm qwpoeiru alskdjfh mznxbcv lkjhgf poiuyt",
]


def test_filter_drops_unseen_languages_and_keeps_held_out_documents(spark, sample_dir):
    model = queries.language_model(spark, sample_dir)
    assert keep_languages(
        make_documents_df(spark, UNSEEN_LANGUAGE_TEXTS), model
    ).isEmpty()
    held_out_df = queries.read_table(spark, sample_dir, "documents").filter(
        "crc32(string(doc_id)) % 5 = 0"
    )
    assert keep_languages(held_out_df, model).count() >= 0.99 * held_out_df.count()


def test_mid_word_block_boundaries_preserve_ngrams(spark, monkeypatch):
    train_rows = [(lang, prose(0, 300, lang)) for lang in ("de", "en")]
    model = train_language_model(make_df(spark, train_rows, "lang string, text string"))
    inputs = pa.array(
        [
            prose(1, 9, "de").replace(" ", ""),
            "",
            f"{prose(2, 4)} 漢字 {prose(3, 4, 'de')}",
        ]
    )
    expected = model.predict(inputs).to_pylist()
    for block_bytes in (16, 17, 21):
        monkeypatch.setattr(texts, "BLOCK_BYTES", block_bytes)
        assert model.predict(inputs).to_pylist() == [
            pytest.approx(row, abs=1e-4) for row in expected
        ]
