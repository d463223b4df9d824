"""Tests for the language, quality and toxicity classifiers, including label leakage checks."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, expr, lit, when

from brickyield.llm import gru, queries
from brickyield.llm.documents import read_corpus_table
from brickyield.llm.language import LanguageModel
from brickyield.llm.quality import SCORE_AT_THRESHOLD, QualityModel, fit_bradley_terry
from brickyield.llm.toxicity import ToxicityModel, swap_identity_terms
from brickyield.llm.training import sample_labelled_documents, sigmoid
from brickyield.llm.words import hash_strings
from brickyield.session import create_small_df
from tests.llm.support import SYLLABLES, documents, collect_in_id_order, generate_prose
from tests.support import collect_sorted_rows


def test_sample_is_bounded_balanced_and_deterministic(spark):
    docs = spark.range(5_000).selectExpr("id AS doc_id", "string(id) AS text")
    labels = spark.range(9_000).selectExpr("id AS doc_id", "int(id % 100 = 0) AS toxic")
    sample = collect_sorted_rows(
        sample_labelled_documents(docs, labels, "toxic", 200), "label", "text"
    )
    assert len(sample) == 200 and sum(label for label, _ in sample) == 50
    shuffled = sample_labelled_documents(
        docs.repartition(3), labels.repartition(7), "toxic", 200
    )
    assert collect_sorted_rows(shuffled, "label", "text") == sample


def test_sample_excludes_conflicting_and_null_labels(spark):
    rows = [(0, 1), (0, 1), (1, 0), (1, 1), (2, None), (None, 1), (3, 0), (3, None)]
    labels = create_small_df(spark, rows, "doc_id long, toxic int")
    docs = documents(spark, "abcd").union(documents(spark, "z"))
    sample = sample_labelled_documents(docs, labels, "toxic", 10)
    assert collect_sorted_rows(sample, "text", "label") == [("a", 1), ("d", 0)]


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = gru.Network(
        *(array.astype(np.float64) for array in gru.init_network(3, 2, rng))
    )
    windows = rng.integers(4, size=(6, 3))
    labels = np.array([0, 1, 1])
    windows[4:, 1] = gru.PAD

    def compute_loss(direction, step):
        perturbed = gru.Network(
            *(array + step * delta for array, delta in zip(network, direction))
        )
        probs = gru.predict_byte_probabilities(perturbed, windows)[
            :, labels, np.arange(3)
        ]
        return -np.log(probs[windows != gru.PAD]).mean()

    for index, gradient in enumerate(gru.compute_gradients(network, windows, labels)):
        direction = [
            rng.normal(size=a.shape) * (n == index) for n, a in enumerate(network)
        ]
        slope = (compute_loss(direction, 1e-6) - compute_loss(direction, -1e-6)) / 2e-6
        assert (gradient * direction[index]).sum() == pytest.approx(slope, rel=1e-5)


def test_gru_is_bidirectional_and_ignores_padding():
    network = gru.init_network(8, 3, np.random.default_rng(0))
    baseline, padded, changed_end, changed_start = (
        gru.predict_byte_probabilities(network, np.array(window)[:, None])[1]
        for window in ([1, 2, 3], [1, 2, 3, gru.PAD], [1, 2, 4], [4, 2, 3])
    )
    assert np.allclose(baseline, padded)
    assert not np.allclose(baseline, changed_end) and not np.allclose(
        baseline, changed_start
    )


def test_language_predictions_are_pooled_over_full_text(spark):
    rows = [
        (n, generate_prose(n, 40, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 10)
    ]
    rows += [(90, None, "dd"), (91, generate_prose(0, 9), None)]
    train_df = create_small_df(spark, rows, "doc_id long, text string, lang string")
    model = LanguageModel.fit(train_df, steps=150)
    mostly_bb = f"{generate_prose(1, 10_000, 'aa')} {generate_prose(2, 20_000, 'bb')}"
    texts = [generate_prose("new", 4, "cc").upper(), mostly_bb, None, "", "12 !"]
    predictions = model.identify(documents(spark, texts))
    assert collect_in_id_order(predictions, "lang_pred") == [
        "cc",
        "bb",
        "und",
        "und",
        "und",
    ]
    assert collect_in_id_order(predictions, "score") == pytest.approx(
        [1, 0.75, 0, 0, 0], abs=0.05
    )
    assert collect_sorted_rows(
        model.keep_identified(documents(spark, texts), 0.9), "doc_id"
    ) == [(0,)]
    unseen_script = documents(spark, ["東京は日本の首都です", "Αθήνα είναι πρωτεύουσα"])
    assert set(collect_in_id_order(model.identify(unseen_script), "lang_pred")) <= set(
        SYLLABLES
    )
    assert model.keep_identified(unseen_script).isEmpty()


def test_bradley_terry_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < sigmoid(differences @ true_weights)
    fitted_weights = fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.1)


def test_quality_threshold_is_a_quantile_of_all_documents(spark):
    def make_junk_text(seed):
        # Synthetic low-quality text: all caps, symbols or a single repeated word.
        words = generate_prose(seed, 30 + seed).split()
        return [" ".join(words).upper(), " $$$ ".join(words), f"{words[1]} " * 50][
            seed % 3
        ]

    texts = [
        make_junk_text(n) if n % 4 == 0 else generate_prose(n, 30 + n)
        for n in range(200)
    ]
    docs = documents(spark, texts)
    labels = spark.range(80).selectExpr("id AS doc_id", "int(id % 4 != 0) AS quality")
    model = QualityModel.fit(docs, labels)
    assert model.rejected_share == 0.25
    accepted = [
        score >= SCORE_AT_THRESHOLD
        for score in collect_in_id_order(model.score(docs), "score")
    ]
    assert accepted == [n % 4 != 0 for n in range(200)]

    strict_model = QualityModel.fit(docs, labels, reject_share=0.6)
    assert 0.55 < strict_model.rejected_share <= 0.6
    assert strict_model.keep_accepted(docs).count() == round(
        200 * (1 - strict_model.rejected_share)
    )
    for predicate, reject_rate in (("doc_id % 4 = 0", 1), ("doc_id % 4 != 0", 0)):
        assert (
            QualityModel.fit(
                docs, labels, population=docs.filter(predicate)
            ).rejected_share
            == reject_rate
        )


def test_identity_terms_are_swapped_as_whole_words():
    terms = [("some", "tall", "short")]
    texts = pa.array(["Tall folk, stall", "none"])
    neutral = swap_identity_terms(texts, terms, neutral=True)
    assert neutral.to_pylist() == ["some folk, stall", "none"]
    assert swap_identity_terms(texts, terms)[0].as_py() in (
        "short folk, stall",
        "some folk, stall",
    )


def test_counterfactuals_remove_false_positives_on_neutral_mentions(spark):
    # Synthetic posts where the toxic ones almost always mention one of two identity groups.
    rng = random.Random(0)
    insults = ["idiots", "morons", "losers", "clowns"]
    texts = []
    for n in range(600):
        group = rng.choice(["deaf", "elderly"]) if n % 2 or n % 50 == 0 else "some"
        texts.append(
            f"{generate_prose(n, 8)} {group} folk are {rng.choice(insults) if n % 2 else 'here'}"
        )
    labels = spark.range(600).selectExpr("id AS doc_id", "id % 2 AS toxic")
    eval_texts = [
        "Deaf folk are welcome.",
        "Elderly folk are welcome.",
        "They are idiots!",
    ]

    def fit_and_score(weight):
        model = ToxicityModel.fit(
            documents(spark, texts), labels, counterfactual_weight=weight
        )
        return collect_in_id_order(
            model.score(documents(spark, [*eval_texts, None])), "score"
        )

    baseline = fit_and_score(0.0)
    debiased = fit_and_score(1.0)
    assert min(baseline[:2]) > 5 * baseline[3]
    assert (
        debiased[:2] == pytest.approx([debiased[3]] * 2, rel=0.1) and debiased[3] < 0.1
    )
    assert debiased[2] > 0.9


def test_stem_repeated_within_a_passage_is_toxic_regardless_of_text_length(spark):
    # Synthetic slurs share a stem that also prefixes a harmless word in some non-toxic texts.
    def make_slurs(seed, count):
        return " ".join(
            f"grob{word}" for word in generate_prose(seed, count).lower().split()
        )

    texts = [
        f"{generate_prose(n, 30)} {make_slurs(-n, [0, 0, 1, 3][n % 4])}"
        for n in range(400)
    ]
    labels = spark.range(400).selectExpr("id AS doc_id", "int(id % 4 = 3) AS toxic")
    model = ToxicityModel.fit(documents(spark, texts), labels)
    slurs = make_slurs("new", 3)
    padding = " so" * 20_000 + " "
    eval_texts = [
        slurs,
        padding + slurs + padding,
        padding.join(slurs.split()),
        "grob",
        "grob",
    ]
    scored = model.score(documents(spark, eval_texts).coalesce(1))
    unpadded_score, padded_score, *benign_scores = collect_in_id_order(scored, "score")
    assert padded_score == unpadded_score > 0.9 and max(benign_scores) < 0.1


def test_toxic_near_duplicates_do_not_dominate_training(spark):
    # Synthetic posts, plus many near-duplicates of one long toxic post with different endings.
    insults = ["idiot", "moron", "clown"]
    long_post = generate_prose("rant", 8_000, "bb")
    texts = [
        f"{generate_prose(n, 20)} {'friend' if n % 4 else insults[n % 3]}"
        for n in range(400)
    ]
    texts += [f"{long_post} idiot {generate_prose(-n, 3)}" for n in range(100)]
    labels = spark.range(500).selectExpr(
        "id AS doc_id", "int(id % 4 = 0 OR id >= 400) AS toxic"
    )
    model = ToxicityModel.fit(documents(spark, texts), labels)
    *insult_scores, benign_score = collect_in_id_order(
        model.score(documents(spark, [*insults, long_post])), "score"
    )
    assert min(insult_scores) > 0.9 and benign_score < 0.1


def test_keeps_all_features_with_sufficient_support(spark):
    # The toxic texts use the same synthetic words in different orders, so they are not duplicates.
    words = [f"w{n}" for n in range(9_000)]
    texts = [" ".join(random.Random(n).sample(words, len(words))) for n in range(8)]
    texts += [generate_prose(n, 20) for n in range(24)]
    labels = spark.range(32).selectExpr("id AS doc_id", "int(id < 8) AS toxic")
    model = ToxicityModel.fit(documents(spark, texts), labels)
    assert np.isin(hash_strings(pa.array(words)).view(np.int64), model.cues).all()


@pytest.mark.parametrize(
    ("query", "column", "least"),
    [(queries.toxicity, "toxic", 0.9), (queries.quality, "quality", 0.97)],
)
def test_held_out_recall_of_both_classes(spark, data_root, query, column, least):
    data_dir = str(data_root / "sf0.1")
    scored = query(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    is_correct = (col("predicted") == col(column)).cast("int")
    recalls = dict(
        scored.filter("held_out").groupBy(column).agg(avg(is_correct)).collect()
    )
    assert recalls[0] > 0.97 and recalls[1] > least


@pytest.mark.parametrize("learned_from", ["true", "false"], ids=["labels", "nothing"])
def test_save_load_round_trip_preserves_scores(
    spark, small_market, tmp_path, learned_from
):
    docs, labels = (
        read_corpus_table(spark, small_market, n) for n in ("documents", "labels")
    )
    train_df = docs.filter(learned_from)
    cases = [
        (ToxicityModel.fit(train_df, labels), ToxicityModel.score),
        (QualityModel.fit(train_df, labels), QualityModel.score),
        (LanguageModel.fit(train_df, steps=5), LanguageModel.identify),
    ]
    for model, predict in cases:
        model.save(spark, str(tmp_path))
        loaded = type(model).load(spark, str(tmp_path))
        assert collect_sorted_rows(predict(loaded, docs)) == collect_sorted_rows(
            predict(model, docs)
        )
    with pytest.raises(FileNotFoundError, match="lacks toxicity.json"):
        ToxicityModel.load(spark, str(tmp_path))


def test_held_out_language_accuracy(spark, medium_market):
    docs = read_corpus_table(spark, medium_market, "documents")
    predictions = (
        queries.languages(spark, medium_market).filter("held_out").join(docs, "doc_id")
    )
    assert predictions.agg(avg(expr("int(lang = lang_pred)"))).first()[0] > 0.98


@pytest.mark.parametrize(
    "query", [queries.toxicity, queries.quality, queries.languages]
)
def test_held_out_labels_do_not_affect_scores(spark, small_market, tmp_path, query):
    baseline = query(spark, small_market)
    is_held_out = col("doc_id").isin(
        [row.doc_id for row in baseline.filter("held_out").collect()]
    )
    for name, columns in (
        ("labels", ["toxic", "quality"]),
        ("documents", ["lang", "source"]),
    ):
        df = read_corpus_table(spark, small_market, name)
        replacements = {
            c: lit("xx") if name == "documents" else 1 - col(c) for c in columns
        }
        updates = {
            c: when(is_held_out, replacements[c]).otherwise(df[c]) for c in replacements
        }
        df.withColumns(updates).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert collect_sorted_rows(query(spark, str(tmp_path))) == collect_sorted_rows(
        baseline
    )
