"""Test each model for holdout accuracy, leakage of future data and handling of edge-case inputs."""

from datetime import UTC, date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, col, spark_partition_id, split

from pollbook.models import documents, forecast, owners, recommendations, relisting
from pollbook.operators.play_reports import plays
from pollbook.plans.common import load_duckdb_sql
from pollbook.plans.enrichment.queries import predict_repo_language, repository_topics
from pollbook.plans.players import queries
from pollbook.plans.rankings.queries import predict_relisting
from pollbook.sources.tables import read_input
from tests.building import (
    at,
    make_entity,
    write_input_tables,
    ledger,
    date_at,
    make_ranking,
    collect_sorted,
    table,
)
from tests.comparing import connect_duckdb


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def load_plays_before(spark, input_dir, cutoff):
    return plays(
        read_input(spark, input_dir, "usage_ledger").where(col("create_time") < cutoff)
    )


def assert_same_predictions(left_pdf, right_df, join_keys, column):
    joined = left_pdf.merge(right_df.toPandas(), on=join_keys, how="outer")
    np.testing.assert_allclose(joined[f"{column}_x"], joined[f"{column}_y"], atol=1e-6)


def test_relisting_model_meets_auc_threshold_without_leakage(spark, sample):
    predicted = predict_relisting(spark, sample(0.1)).toPandas()
    today = date(2024, 2, 28)
    assert area_under_curve(predicted.probability, predicted.relisted) >= 0.75
    history_df = read_input(spark, sample(0.1), "rankings").where(
        col("list_date") <= today
    )
    assert_same_predictions(
        predicted,
        relisting.predict_relisting(history_df, today),
        "name_key",
        "probability",
    )


def test_lapse_model_meets_auc_threshold_without_leakage(spark, sample):
    predicted = queries.predict_owner_lapse(spark, sample(0.1)).toPandas()
    cutoff = datetime(2024, 2, 16, tzinfo=UTC)
    assert area_under_curve(predicted.probability, predicted.lapsed) >= 0.85
    leak_free_df = owners.predict_lapse(
        load_plays_before(spark, sample(0.1), cutoff), cutoff.date()
    )
    assert_same_predictions(predicted, leak_free_df, "owner_id", "probability")

    expected = connect_duckdb(sample(0.1)).sql(
        f"""
        SELECT owner_id, max(play_date) FILTER (play_date < '2024-02-16') AS last_play_date,
               NOT bool_or(play_date BETWEEN '2024-02-16' AND '2024-02-29')
        FROM ({load_duckdb_sql("plays")}) GROUP BY owner_id HAVING last_play_date IS NOT NULL"""
    )
    assert set(predicted.drop(columns="probability").itertuples(index=False)) == set(
        expected.fetchall()
    )


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    predicted = queries.forecast_game_playtime(spark, sample(0.1)).toPandas()
    cutoff = datetime(2024, 2, 23, tzinfo=UTC)
    conn = connect_duckdb(sample(0.1))
    conn.register("predicted", predicted)
    mse, baseline_mse, actuals_match = conn.sql(f"""
        WITH daily AS (SELECT appid, play_date, sum(playtime) AS minutes FROM ({load_duckdb_sql("plays")}) GROUP BY ALL)
        SELECT avg((forecast_minutes - actual_minutes) ** 2), avg((coalesce(before.minutes, 0) - actual_minutes) ** 2),
               bool_and(actual_minutes = coalesce(daily.minutes, 0))
        FROM predicted LEFT JOIN daily USING (appid, play_date)
        LEFT JOIN daily AS before ON before.appid = predicted.appid AND before.play_date = predicted.play_date - 7
        """).fetchall()[0]
    assert actuals_match and mse < 0.8 * baseline_mse
    leak_free_df = forecast.forecast_playtime(
        load_plays_before(spark, sample(0.1), cutoff), cutoff.date()
    )
    assert_same_predictions(
        predicted, leak_free_df, ["appid", "play_date"], "forecast_minutes"
    )


def test_recommendations_beat_popularity_baseline(spark, sample):
    conn = connect_duckdb(sample(0.1))
    conn.register("recommended", queries.recommend_games(spark, sample(0.1)).toArrow())
    hits, baseline_hits, already_owned, row_count, expected_count = conn.sql("""
        WITH held AS (
            SELECT DISTINCT owner_id, appid FROM usage_ledger WHERE create_time < '2024-02-16' AND appid IS NOT NULL
        ), popular AS (
            SELECT owner_id, appid
            FROM (FROM (SELECT DISTINCT owner_id FROM held), (SELECT appid, count(*) AS n FROM held GROUP BY appid))
            ANTI JOIN held USING (owner_id, appid)
            QUALIFY row_number() OVER (PARTITION BY owner_id ORDER BY n DESC, appid) <= 10
        )
        SELECT (SELECT count(*) FROM recommended SEMI JOIN usage_ledger USING (owner_id, appid)),
               (SELECT count(*) FROM popular SEMI JOIN usage_ledger USING (owner_id, appid)),
               (SELECT count(*) FROM recommended SEMI JOIN held USING (owner_id, appid)),
               (SELECT count(DISTINCT (owner_id, appid)) FROM recommended), (SELECT count(*) FROM popular)
        """).fetchall()[0]
    assert (
        hits > 1.2 * baseline_hits
        and already_owned == 0
        and row_count == expected_count
    )


def test_five_segments_explain_most_of_the_variance(spark, sample):
    segmented = queries.segment_owners(spark, sample(0.1)).toPandas()
    features = np.log1p(segmented[["total_minutes", "games", "active_days"]])
    features = (features - features.mean()) / features.std(ddof=0)
    residuals = features - features.groupby(segmented.segment).transform("mean")
    assert set(segmented.segment) == set(range(5))
    assert (residuals**2).to_numpy().sum() <= 0.25 * (features**2).to_numpy().sum()


def test_language_classifier_meets_holdout_accuracy_threshold(spark, sample):
    predicted = predict_repo_language(spark, sample(0.1)).toPandas()
    labeled = predicted[predicted.repo_language != ""]
    assert (labeled.predicted_language == labeled.repo_language).mean() >= 0.7
    assert predicted.confidence.between(0, 1).all()


def test_topic_model_recovers_synthetic_topics_and_weekly_shares(spark, tmp_path):
    topics = {
        "db": "table index query",
        "ui": "button colour layout",
        "net": "socket 网络 router",
    }
    entities = [
        make_entity(f"{topic}/{n}", readme=f"the {words} " * 9)
        for topic, words in topics.items()
        for n in range(20)
    ]
    rankings = [
        make_ranking(4, rank, name)
        for rank, name in enumerate(
            ["DB/1", "db/2", "db/3", "ui/1", "blank", "unknown"]
        )
    ]
    input_dir = write_input_tables(
        tmp_path,
        entities=[*entities, make_entity("blank")],
        rankings=[*rankings, make_ranking(11, 1, "net/1")],
    )
    shares = repository_topics(spark, input_dir, topics=6, terms=3)
    terms = array_sort(split("top_terms", " ")).alias("terms")
    weekly_shares = shares.groupBy("week_start", terms).agg(
        F.sum("share").alias("share")
    )
    assert collect_sorted(weekly_shares.where("share > 0.1")) == [
        (date_at(4), sorted(topics["ui"].split()), pytest.approx(0.25, abs=0.05)),
        (date_at(4), sorted(topics["db"].split()), pytest.approx(0.75, abs=0.05)),
        (date_at(11), sorted(topics["net"].split()), pytest.approx(1, abs=0.05)),
    ]


def test_relisting_model_learns_that_low_ranks_drop_off(spark, tmp_path):
    recurring = [
        make_ranking(day, 1, "Stays" if day % 2 else "stays") for day in range(1, 12)
    ]
    one_off = [
        make_ranking(day, rank, f"once/{day}")
        for day in range(1, 12)
        for rank in (24, 25)
    ]
    predicted = predict_relisting(
        spark,
        write_input_tables(tmp_path, rankings=recurring + one_off),
        today=date_at(10),
    )
    assert [(*row[:2], row[2] > 0.5, row[3]) for row in collect_sorted(predicted)] == [
        ("once/10", 24, False, False),
        ("stays", 1, True, True),
    ]


def test_models_handle_owners_with_identical_activity(spark):
    rows = [
        (owner_id, appid, at(day), 10)
        for owner_id in (1, 2)
        for appid in ("a", None)
        for day in (1, 2)
    ]
    ledger_df = table(
        spark, "usage_ledger", ledger(*rows, (2, "b", at(1), None), (2, "b", at(2), -5))
    )
    assert collect_sorted(owners.segment_owners(plays(ledger_df))) == [
        (1, 10, 1, 1, 0),
        (2, 10, 1, 1, 0),
    ]
    assert (
        collect_sorted(
            owners.predict_lapse(plays(ledger_df), date_at(3)), "probability", "lapsed"
        )
        == [(0.5, True)] * 2
    )
    assert collect_sorted(
        forecast.forecast_playtime(plays(ledger_df), date_at(3), days=1)
    ) == [("a", date_at(3), pytest.approx(2 * 10), 0)]
    assert collect_sorted(
        recommendations.recommend_games(ledger_df, at(3)), "owner_id", "place", "appid"
    ) == [(1, 1, "b")]


@pytest.mark.parametrize(
    ("cutoff", "language"), [(date_at(1), None), (date_at(2), "Go")]
)
def test_language_classifier_handles_empty_training_set_or_vocabulary(
    spark, cutoff, language
):
    entities = [
        make_entity("known", readme="!!!"),
        make_entity("open", readme="🧭", repo_language=""),
        make_entity("empty", readme=""),
    ]
    predicted = documents.predict_language(table(spark, "entities", entities), cutoff)
    assert collect_sorted(predicted, "repository_name", "predicted_language")[-1] == (
        "open",
        language,
    )
    assert predicted.count() == (1 if language else 2)


def test_language_classifier_uses_rarest_terms_of_large_vocabulary(spark):
    def make_readme(language, index):
        frequent_terms = " ".join(f"{language}{term_id}" for term_id in range(20_000))
        return f"{frequent_terms} rare{language}" if index else frequent_terms

    labeled = [
        make_entity(
            f"{language}/{index}",
            readme=make_readme(language, index),
            repo_language=language,
        )
        for language in ("go", "rust")
        for index in range(6)
    ]
    unlabeled = [
        make_entity(language, readme=f"rare{language}", repo_language="")
        for language in ("go", "rust")
    ]
    predicted = documents.predict_language(
        table(spark, "entities", labeled + unlabeled), date_at(2)
    )
    assert collect_sorted(predicted) == [
        (language, "", language, pytest.approx(6 / 7, 1e-5))
        for language in ("go", "rust")
    ]


@pytest.mark.parametrize("broadcast_entries", [0, 1000], ids=["shuffled", "broadcast"])
def test_document_scoring_scales_out_with_bounded_task_size(
    spark, monkeypatch, broadcast_entries
):
    monkeypatch.setattr("pollbook.session.ENTRIES_PER_TASK", 100)
    monkeypatch.setattr(documents, "ENTRIES_PER_TASK", broadcast_entries)
    docs_df = spark.range(600).selectExpr(
        "string(id) AS repository_name", "array('go', 'both', 'unknown') AS words"
    )
    model = spark.sql(
        "VALUES ('Go', 'go', 3), ('Go', 'both', 1), ('C', 'both', 2) AS t(repo_language, word, count)"
    )
    scored = (
        documents._sum_log_likelihoods(docs_df, model, 2)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    expected = pytest.approx({"Go": np.log(8), "C": np.log(3)})
    assert [(row.evidence, row.known) for row in scored] == [(expected, 2)] * 600
    assert np.bincount([row.task for row in scored]).max() < 100


def test_documents_with_only_rare_or_common_terms_are_assigned_topics(spark, tmp_path):
    long_docs = [
        make_entity(
            f"w/{n}",
            readme=" ".join(f"the w{n}x{term_id}" for term_id in range(9000)) * 2,
        )
        for n in range(4)
    ]
    entities = [
        *long_docs,
        make_entity("rare", readme="hapax"),
        make_entity("common", readme="the"),
    ]
    input_dir = write_input_tables(
        tmp_path,
        entities=entities,
        rankings=[make_ranking(4, 1, "rare"), make_ranking(11, 1, "common")],
    )
    weekly_totals = (
        repository_topics(spark, input_dir, topics=2)
        .groupBy("week_start")
        .agg(F.sum("list_places").alias("all"))
    )
    assert collect_sorted(weekly_totals) == [
        (date_at(4), pytest.approx(1)),
        (date_at(11), pytest.approx(1)),
    ]


def test_forecast_total_scales_linearly_with_large_playtime_deltas(spark):
    def get_forecast_total(minutes_by_game):
        rows = [
            (1, appid, at(day), minutes)
            for appid, minutes in minutes_by_game.items()
            for day in (1, 2)
        ]
        forecast_df = forecast.forecast_playtime(
            plays(table(spark, "usage_ledger", ledger(*rows))), date_at(3), days=1
        )
        return sum(
            minutes for (minutes,) in collect_sorted(forecast_df, "forecast_minutes")
        )

    assert get_forecast_total({"a": 99_000, "b": 1000}) == pytest.approx(
        100 * get_forecast_total({"a": 990, "b": 10})
    )
