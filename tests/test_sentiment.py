"""Tests for the three headline scorers and for joining sentiment scores to price bars."""

import pytest
from pyspark.errors import PythonException

from tests.builders import LEXICON, make_bar, day, make_headline, collect_sorted_tuples
from tickerloom.jobs.news import with_score_cache
from tickerloom.models.headlines import HeadlineModel
from tickerloom.models.lexicon import LexiconScorer
from tickerloom.models.pretrained import PretrainedScorer
from tickerloom.operators import sentiment
from tickerloom.plans import sentiment as plans


@pytest.fixture
def titled(table):
    return lambda *titles: table(
        "news", [make_headline("A", 0, title) for title in titles]
    )


@pytest.fixture
def scorer(table):
    return LexiconScorer(table("sentiment_lexicon", LEXICON))


@pytest.mark.parametrize("inline_limit", [0, 100])
def test_lexicon_scores_match_for_inline_and_join_strategies(
    table, titled, inline_limit
):
    expected = {
        "": ("neutral", 0.0),
        "Profit, then LOSS": ("neutral", 0.0),
        "profit profit": ("positive", 0.5),
        "fraud fraud fraud": ("negative", -1.0),
        "profits and İloss": ("neutral", 0.0),
        "ÉLAN": ("positive", 0.125),
        "\U0001f4c8" * 508 + "lossless soars": ("negative", -0.25),
    }
    scored_df = LexiconScorer(table("sentiment_lexicon", LEXICON), inline_limit)(
        titled(*expected)
    )
    assert {
        row.title: (row.label, row.sentiment) for row in scored_df.collect()
    } == expected


def test_weekend_news_is_dropped_by_same_day_join_but_carried_to_next_session(
    table, scorer
):
    friday, saturday, monday = 2, 3, 5
    prices_df = table("prices", [make_bar("A", friday, 1), make_bar("A", monday, 1)])
    news_rows = [
        make_headline("A", saturday, "fraud"),
        make_headline("A", monday + 1, "soars"),
    ]
    daily_df = sentiment.daily_sentiment(scorer(table("news", news_rows)))

    same_day_df = sentiment.attach_sentiment(prices_df, daily_df)
    assert collect_sorted_tuples(same_day_df, "headlines", "sentiment_score") == [
        (0, 0.0),
        (0, 0.0),
    ]
    next_session_df = sentiment.next_session_sentiment(prices_df, daily_df)
    assert collect_sorted_tuples(
        next_session_df, "date", "carried_over", "sentiment_score"
    ) == [
        (day(friday), 0, 0.0),
        (day(monday), 1, -0.5),
    ]


def test_pretrained_scorer_isolates_per_title_failures(titled):
    results = {
        "good": ("POSITIVE", 0.9),
        "bad": ("negative", 0.6),
        "x" * 512: ("neutral", 0.8),
    }

    def load_model():
        return lambda texts: [results[text] for text in texts]

    scored_df = PretrainedScorer(load_model)(
        titled("good", "unreadable", "bad", "x" * 600, "good", None)
    )
    assert collect_sorted_tuples(scored_df, "id", "label", "sentiment") == [
        (1, "positive", 0.9),
        (2, None, 0.0),
        (3, "negative", -0.6),
        (4, "neutral", 0.0),
        (5, "positive", 0.9),
        (6, None, 0.0),
    ]


def test_pretrained_scorer_raises_when_model_fails_to_load(titled):
    def load_model():
        raise OSError("no weights")

    with pytest.raises(PythonException, match="no weights"):
        PretrainedScorer(load_model)(titled("good")).collect()


def test_score_cache_scores_each_title_once_per_model(store, titled, scorer):
    calls = []

    def spy_scorer(headlines_df):
        calls.append(collect_sorted_tuples(headlines_df, "title"))
        return scorer(headlines_df)

    with_score_cache(store, spy_scorer, "first")(titled("fraud", "fraud"))
    scored_df = with_score_cache(store, spy_scorer, "first")(titled("fraud", "Fraud"))
    with_score_cache(store, spy_scorer, "second")(titled("fraud"))
    assert calls == [[("fraud",)], [("Fraud",)], [("fraud",)]]
    assert collect_sorted_tuples(scored_df, "id", "sentiment") == [(1, -0.5), (2, -0.5)]


def test_headline_model_uses_bigrams_and_round_trips_through_save(
    spark, table, titled, tmp_path
):
    phrase_labels = {
        "will beat": "positive",
        "not beat": "negative",
        "will not meet": "neutral",
    }
    examples = [
        {"title": f"firm{i} {phrase} targets", "label": label}
        for i in range(12)
        for phrase, label in [
            *phrase_labels.items(),
            ("not beat", "unsure"),
            ("will beat", None),
        ]
    ]
    model = HeadlineModel.fit(table("headline_labels", examples))
    model.save(str(tmp_path / "model"))

    news_df = titled(
        *(f"Newco {phrase.upper()} targets" for phrase in phrase_labels),
        "",
        "速報",
        None,
    )
    scored_rows = collect_sorted_tuples(
        model(news_df), "id", "label", "score", "sentiment"
    )
    assert [label for _, label, _, _ in scored_rows[:3]] == list(phrase_labels.values())
    assert all(1 / 3 <= score <= 1 for _, _, score, _ in scored_rows[:5])
    assert scored_rows[5] == (6, None, None, 0.0)
    reloaded = HeadlineModel.load(spark, str(tmp_path / "model"))
    assert (
        collect_sorted_tuples(reloaded(news_df), "id", "label", "score", "sentiment")
        == scored_rows
    )


def test_headline_model_raises_on_single_class_or_missing_path(spark, table, tmp_path):
    with pytest.raises(ValueError, match="two classes"):
        HeadlineModel.fit(
            table("headline_labels", [{"title": "x", "label": "neutral"}])
        )
    with pytest.raises(FileNotFoundError):
        HeadlineModel.load(spark, str(tmp_path / "absent"))


def test_headline_model_generalizes_to_holdout_and_correlates_with_lexicon(
    spark, medium_data, tmp_path
):
    model_dir = str(tmp_path / "model")
    predictions = plans.train_headline_classifier(
        spark, medium_data, model_dir
    ).collect()
    assert sum(row.label == row.predicted for row in predictions) >= 0.8 * len(
        predictions
    )

    model_df = plans.learned_daily_sentiment(spark, medium_data, model_dir)
    lexicon_df = plans.daily_sentiment(spark, medium_data).toDF(
        "ticker", "date", "headlines", "listed"
    )
    joined_pdf = (
        model_df.join(lexicon_df, ["ticker", "date", "headlines"], "full")
        .toArrow()
        .to_pandas()
    )
    assert joined_pdf.notna().all(axis=None)
    assert joined_pdf.sentiment_score.corr(joined_pdf.listed) >= 0.6
    lower = -joined_pdf.negatives / joined_pdf.headlines
    upper = joined_pdf.positives / joined_pdf.headlines
    assert joined_pdf.sentiment_score.between(lower, upper).all()


def test_score_cache_retries_failed_titles_on_next_run(store, titled):
    def run_scoring(results):
        scorer = PretrainedScorer(
            lambda: lambda texts: [results[text] for text in texts]
        )
        return collect_sorted_tuples(
            with_score_cache(store, scorer, "model")(titled("a", "b")),
            "title",
            "sentiment",
        )

    assert run_scoring({"a": ("positive", 0.9)}) == [("a", 0.9), ("b", 0.0)]
    assert run_scoring({"b": ("negative", 0.7)}) == [("a", 0.9), ("b", -0.7)]
