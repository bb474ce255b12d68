"""Tests for model quality on held-out data, data leakage and edge cases."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, least, lit

from tallyhouse.domain import CHANNELS, MERCHANT_CATEGORIES
from tallyhouse.models.anomaly import score_transactions
from tallyhouse.models.channel import backfill_channels
from tallyhouse.models.forecast import forecast_counts
from tallyhouse.models.segments import segment_customers
from tallyhouse.models.upgrades import score_upgrade_propensity
from tallyhouse.queries import predictions
from tallyhouse.sources.archive import Archive
from tests.builders import txn, values, version
from tests.comparison import run_sql


@pytest.fixture(scope="module")
def largest(data_root) -> str:
    return str(data_root / "sf0.1")


def test_segments_are_compact_and_customers_map_to_nearest_centroid(spark, largest):
    share_exprs = [
        f"avg((merchant_category = '{category}')::INT)"
        for category in MERCHANT_CATEGORIES
    ]
    source_sql = f"FROM stored_facts WHERE merchant_category IN {MERCHANT_CATEGORIES}"
    expected = run_sql(
        f"SELECT customer_id, {', '.join(share_exprs)} {source_sql} GROUP BY ALL",
        largest,
    )
    segments_pdf = predictions.customer_segments(spark, largest).toPandas()
    assert len(segments_pdf) == expected.num_rows
    features = (
        expected.to_pandas()
        .set_index("customer_id")
        .loc[segments_pdf.customer_id]
        .to_numpy()
    )

    centroids = np.array(
        [features[segments_pdf.segment == n].mean(axis=0) for n in range(5)]
    )
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert np.allclose(
        distances[np.arange(len(segments_pdf)), segments_pdf.segment],
        segments_pdf.distance,
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() >= 0.95
    assert (segments_pdf.distance**2).sum() <= 0.65 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_each_customer_gets_own_segment_when_fewer_customers_than_segments(make):
    categories = {"a": "atm", "b": "retail", "c": "Retail", "d": None}
    txns = [
        txn(customer_id, customer_id=customer_id, merchant_category=category)
        for customer_id, category in categories.items()
    ]
    segments_df = segment_customers(make.facts(*txns))
    assert values(segments_df, "customer_id", "distance") == [("a", 0.0), ("b", 0.0)]


def test_channel_model_beats_majority_class_baseline_on_holdout(spark, largest):
    result_pdf = (
        predictions.channel_backfill_model(spark, largest).toArrow().to_pandas()
    )
    train_pdf = result_pdf[result_pdf.data_split == "train"]
    test_pdf = result_pdf[result_pdf.data_split == "test"]
    baseline_accuracy = (test_pdf.channel == train_pdf.channel.mode()[0]).mean()
    assert (
        test_pdf.channel == test_pdf.predicted_channel
    ).mean() >= baseline_accuracy + 0.08
    assert (
        result_pdf.predicted_channel.isin(CHANNELS).all()
        and result_pdf.confidence.between(0, 1).all()
    )


def test_channel_model_ignores_holdout_labels_and_handles_edge_cases(make):
    txns = [txn("train", channel="atm"), txn("odd", customer_id="new", channel="ATM")]
    txns += [txn("bare", event_timestamp=None, merchant_category=None)]

    def predict(holdout_channel: str, train_through: date = date(2026, 4, 1)) -> list:
        holdout_txns = [
            txn(f"test{n}", channel=holdout_channel, source_day="2026-04-02")
            for n in range(5)
        ]
        backfilled_df = backfill_channels(
            make.clean(*txns, *holdout_txns), train_through
        )
        return values(backfilled_df, "predicted_channel", "confidence")

    web_holdout_predictions = predict("web")
    assert web_holdout_predictions == predict("mobile")
    assert {channel for channel, _ in web_holdout_predictions} == {"atm"}
    assert set(predict("web", train_through=date(2026, 1, 1))) == {(None, None)}


def test_upgrade_scores_rank_upgraded_customers_higher(spark, largest):
    scores_pdf = predictions.tier_upgrade_propensity(spark, largest).toPandas()
    n_pos = scores_pdf.upgraded.sum()
    n_neg = (~scores_pdf.upgraded).sum()
    mann_whitney_u = (
        scores_pdf.score.rank()[scores_pdf.upgraded].sum() - n_pos * (n_pos + 1) / 2
    )
    assert mann_whitney_u / (n_pos * n_neg) >= 0.65
    assert scores_pdf.score.between(0, 1).all() and scores_pdf.customer_id.is_unique


def test_upgrade_scores_do_not_leak_future_data(spark, data_root):
    archive = Archive(spark, str(data_root / "sf0.01"))
    cutoff = date(2026, 2, 28)
    dimension_df = archive.dimension()
    facts_df = archive.facts()
    as_of_dimension_df = dimension_df.where(
        col("effective_from") <= cutoff
    ).withColumns(
        {"effective_to": least("effective_to", lit(cutoff)), "is_current": lit(False)}
    )
    as_of_scores_df = score_upgrade_propensity(
        as_of_dimension_df, facts_df.where(col("event_date") <= cutoff), cutoff
    )
    full_scores_df = score_upgrade_propensity(dimension_df, facts_df, cutoff)
    assert values(as_of_scores_df, "customer_id", "score") == values(
        full_scores_df, "customer_id", "score"
    )


def test_customers_below_top_tier_are_scored_even_without_facts(make):
    dimension_df = make.dimension(
        version("1", "rises", "bronze", "2026-01-01"),
        version("2", "rises", "gold", "2026-03-31"),
        version("3", "leaves", "gold", "2026-01-01", "2026-02-28"),
        version("4", "top", "platinum", "2026-01-01"),
        version("5", "odd", "Gold", "2026-01-01"),
    )
    scores_df = score_upgrade_propensity(dimension_df, make.facts(), date(2026, 2, 28))
    # Neither customer upgraded in February, so both get the smoothed rate (0 + 1) / (2 + 2).
    assert values(scores_df) == [
        ("leaves", "gold", False, 0.25),
        ("rises", "bronze", True, 0.25),
    ]


def test_forecast_beats_recent_mean_baseline(spark, largest):
    forecast_pdf = predictions.daily_volume_forecast(spark, largest).toPandas()
    errors = (
        forecast_pdf[["forecast_count", "baseline_count"]]
        .sub(forecast_pdf.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_count <= 0.7 * errors.baseline_count


def test_forecast_captures_weekly_seasonality_despite_outage_and_ignores_future_data(
    make,
):
    cutoff = date(2026, 3, 15)
    days = [cutoff - timedelta(days_ago) for days_ago in range(42) if days_ago != 10]
    past_txns = [
        txn("t", event_date=day)
        for day in days
        for _ in range(2 if day.weekday() > 4 else 9)
    ]
    future_txns = [
        txn("t", event_date="2026-03-16", currency=code)
        for code in ["USD"] * 50 + ["EUR"]
    ]
    forecast_df = forecast_counts(
        make.facts(*past_txns, *future_txns), cutoff, horizon=7
    )
    _, actual, forecast = zip(
        *values(forecast_df, "event_date", "actual_count", "forecast_count")
    )
    assert actual == (50, 0, 0, 0, 0, 0, 0)
    assert forecast == pytest.approx([9, 9, 9, 9, 9, 2, 2])


def test_forecast_uses_full_history(make):
    cutoff = date(2026, 3, 15)
    recent_txns = [
        txn("t", event_date=cutoff - timedelta(days_ago)) for days_ago in range(70)
    ] * 4
    old_txns = [
        txn("t", event_date=cutoff - timedelta(days_ago)) for days_ago in range(70, 140)
    ]
    (recent_only_forecast,), (full_history_forecast,) = (
        values(forecast_counts(make.facts(*txns), cutoff, horizon=1), "forecast_count")
        for txns in (recent_txns, recent_txns + old_txns)
    )
    assert recent_only_forecast == pytest.approx(4) and full_history_forecast > 4.2


def test_anomaly_scores_are_relative_to_customer_history(make):
    history = [txn("t", amount=9 + n % 3) for n in range(60)]
    history += [txn("t", customer_id="rich", amount=9000) for _ in range(60)]
    incoming_df = make.facts(
        txn("usual"),
        txn("usual for them", customer_id="rich", amount=9000),
        txn("amount", amount=9000),
        txn("hour", event_timestamp="2026-04-01T03:00:00"),
        txn("currency", currency="INR"),
        txn("category", merchant_category=None),
        txn("stranger", customer_id="new", event_timestamp=None, amount_usd=None),
    )
    scores = {
        row[0]: row
        for row in score_transactions(make.facts(*history), incoming_df).collect()
    }
    assert (
        max(scores["usual"].anomaly_score, scores["usual for them"].anomaly_score) < 0.5
    )
    for feature in ("amount", "hour", "currency", "category"):
        assert (
            scores[feature].main_reason == feature and scores[feature].anomaly_score > 3
        )
    assert scores["stranger"].history_txns == 0 and scores["stranger"].anomaly_score > 0
