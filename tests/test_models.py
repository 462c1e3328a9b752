"""Tests that compare each model with a simple baseline on held-out data and cover edge cases."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from salesmart.defaults import BUYER_HORIZON, CUTOFF
from salesmart.expected import prepend_view_definitions
from salesmart.models import (
    anomalies,
    demand,
    queries,
    recommendations,
    reviews,
    shipping,
    weights,
)
from salesmart.models.buyers import forecast_buyer_value
from salesmart.models.topics import discover_topics
from salesmart.operators.rows import merge_by_id
from salesmart.period import Period
from salesmart.schemas import (
    CUSTOMERS,
    DELIVERED,
    GEOLOCATION,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    PURCHASED_AT,
    REVIEWS,
    SELLERS,
    SHIPPED_AT,
)
from salesmart.sources.tables import read_tables
from tests.support import at, to_multiset, connect_duckdb, make_df

LATER_ORDERS_SQL = (
    "SELECT order_id FROM merged_orders WHERE order_purchase_timestamp >= '2024-09-01'"
)


def run_reference_sql(data_dir, statement):
    return connect_duckdb(data_dir).sql(prepend_view_definitions(statement)).fetchall()


def compute_roc_auc(pdf, label_col, score_col):
    pdf = pdf.dropna(subset=label_col)
    is_positive = pdf[label_col].astype(bool)
    ranks = pdf[score_col].rank()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_delivery_days_model_beats_median_baseline(spark, large_tables):
    pdf = queries.delivery_days_model(spark, large_tables).toPandas()
    [(median,)] = run_reference_sql(
        large_tables,
        f"""SELECT median(epoch({DELIVERED} - {PURCHASED_AT})) / 86400 FROM merged_orders
        WHERE {DELIVERED} >= {PURCHASED_AT} AND {DELIVERED} < '2024-09-01'""",
    )
    assert to_multiset(zip(pdf.order_id)) == to_multiset(
        run_reference_sql(large_tables, LATER_ORDERS_SQL)
    )
    mae = (pdf.predicted_days - pdf.actual_days).abs().mean()
    assert mae < 0.7 * (median - pdf.actual_days).abs().mean()


def test_late_orders_have_higher_risk_scores(spark, large_tables):
    pdf = queries.late_delivery_risk(spark, large_tables).toPandas()
    assert to_multiset(zip(pdf.order_id)) == to_multiset(
        run_reference_sql(large_tables, LATER_ORDERS_SQL)
    )
    assert compute_roc_auc(pdf, "is_late", "risk") > 0.75


def test_freight_model_beats_flat_rate_baseline(spark, large_tables):
    pdf = queries.freight_cost_model(spark, large_tables).toPandas()
    item_counts = dict(
        run_reference_sql(
            large_tables, "SELECT order_id, count(*) FROM order_items GROUP BY ALL"
        )
    )
    [(rate,)] = run_reference_sql(
        large_tables, "SELECT median(freight_value) FROM order_items"
    )
    mae = (pdf.predicted_freight - pdf.actual_freight).abs().mean()
    assert (
        mae
        < 0.5 * (rate * pdf.order_id.map(item_counts) - pdf.actual_freight).abs().mean()
    )


def test_shipping_predictions_have_no_target_leakage(spark, awkward_tables):
    table_names = ORDERS, ITEMS, CUSTOMERS, SELLERS, PRODUCTS, GEOLOCATION
    unmasked = shipping.Shipments.of(*read_tables(spark, awkward_tables, *table_names))

    def mask_holdout_columns(df, *columns):
        is_before_cutoff = F.col(PURCHASED_AT) < F.lit(CUTOFF).cast("timestamp_ntz")
        return df.withColumns(
            {name: F.when(is_before_cutoff, F.col(name)) for name in columns}
        )

    masked = shipping.Shipments(
        mask_holdout_columns(unmasked.orders, SHIPPED_AT, DELIVERED),
        mask_holdout_columns(unmasked.items, "freight_value"),
    )
    for predict, column in [
        (shipping.predict_delivery_days, "predicted_days"),
        (shipping.predict_lateness, "risk"),
        (shipping.predict_freight, "predicted_freight"),
    ]:
        predictions, masked_predictions = (
            dict(predict(shipments, CUTOFF).select("order_id", column).collect())
            for shipments in (unmasked, masked)
        )
        assert predictions and all(
            0 <= value < np.inf for value in predictions.values()
        )
        assert predictions == pytest.approx(masked_predictions, rel=1e-4, abs=1e-6)


def test_sentiment_model_detects_negative_reviews(spark, large_tables):
    pdf = queries.review_sentiment_model(spark, large_tables).toPandas()
    assert compute_roc_auc(pdf, "is_negative", "negative_probability") > 0.88


def test_sentiment_normalises_case_and_unicode_and_handles_unseen_words(spark):
    train_rows = [
        (f"{n}", "o", n, None, "pésimo" if n < 3 else "bom", "2024-01-01")
        for n in range(6)
    ]
    texts = {"composed": "pésimo", "other": "PÉSIMO", "unseen": "zzz", "digits": "123"}
    holdout_rows = [
        (name, "o", 5, None, text, "2024-09-01") for name, text in texts.items()
    ]
    scored = reviews.predict_sentiment(
        make_df(spark, REVIEWS, train_rows + 2 * holdout_rows), CUTOFF
    ).collect()
    probabilities = {row.review_id: row.negative_probability for row in scored}
    assert len(scored) == 3
    assert (
        1
        >= probabilities["composed"]
        == probabilities["other"]
        > probabilities["unseen"]
        > 0
    )


def test_topic_model_recovers_synthetic_topics(spark):
    rng = np.random.default_rng(4)
    suffixes = "abcdefghijklmnop"
    vocabularies = {
        name: [name + suffix for suffix in suffixes] for name in ("box", "late", "fit")
    }
    rows = [
        (f"{name}{n}", name, 3, None, " ".join(rng.choice(vocabulary, 6)))
        for name, vocabulary in vocabularies.items()
        for n in range(150)
    ] + [("rare", "none", 3, "unheard"), ("wordless", "none", 3, "123")]
    assignments = discover_topics(make_df(spark, REVIEWS, rows), topics=5).toPandas()

    assert assignments[assignments.topic.isna()].review_id.tolist() == ["rare"]
    assert assignments.topic_terms.isna().equals(assignments.topic.isna())
    contingency_table = pd.crosstab(assignments.topic, assignments.order_id)
    assert contingency_table.max(axis=1).sum() > 0.95 * 450
    top_term_matches = [
        row.topic_terms.startswith(row.order_id)
        for row in assignments.dropna().itertuples()
    ]
    assert np.mean(top_term_matches) > 0.95


def test_topic_model_finds_topics_that_each_cover_a_third_of_reviews(spark):
    topic_texts = {
        "late": "the parcel came late",
        "box": "the box was torn",
        "fit": "the shoes pinch",
    }
    rows = [
        (f"{n}", name, 3, None, text)
        for name, text in topic_texts.items()
        for n in range(100)
    ]
    topic_counts = to_multiset(
        discover_topics(make_df(spark, REVIEWS, rows)), "order_id", "topic"
    )
    assert set(topic_counts.values()) == {100} and {
        topic for _, topic in topic_counts
    } == {1, 2, 3}


def test_topic_model_does_not_truncate_large_vocabulary(spark):
    digits_to_letters = str.maketrans("0123456789", "abcdefghij")
    rare_words = [
        ("late" if n % 2 else "torn", str(n).translate(digits_to_letters))
        for n in range(25_000)
    ]
    rows = [
        (word, label, 3, None, f"{label} {label}ly {word}")
        for label, word in rare_words
    ]
    rows += [(word, label, 3, None, word) for label, word in rare_words]
    topic_counts = to_multiset(
        discover_topics(make_df(spark, REVIEWS, rows), iterations=3),
        "order_id",
        "topic",
    )
    topics = [topic for _, topic in topic_counts]
    assert (
        topic_counts.total() == 50_000
        and None not in topics
        and len(set(topics)) == len(topics)
    )


def test_weight_imputation_beats_median_baseline(spark, large_tables):
    pdf = queries.product_weight_imputation(spark, large_tables).toPandas()
    log_mae = np.log(pdf.estimated_weight_g / pdf.known_weight_g).abs().mean()
    assert (
        log_mae
        < 0.35 * np.log(pdf.known_weight_g.median() / pdf.known_weight_g).abs().mean()
    )
    assert pdf.filled_weight_g.equals(pdf.known_weight_g.fillna(pdf.estimated_weight_g))


def test_known_weight_does_not_leak_into_its_own_estimate(spark):
    def estimate_weights(known_weight):
        other_rows = [
            ("b", "toys", 1, 1, 1, 800, 20, 20, 20),
            ("zero", "toys", 1, 1, 1, 0),
            ("bare",),
        ]
        rows = [("a", "toys", 1, 1, 1, known_weight, 10, 10, 10), *other_rows]
        imputed = weights.impute_weights(make_df(spark, PRODUCTS, rows))
        return dict(imputed.select("product_id", "estimated_weight_g").collect())

    light_estimates = estimate_weights(1)
    heavy_estimates = estimate_weights(1_000_000)
    assert light_estimates["a"] == heavy_estimates["a"] == pytest.approx(100, rel=1e-4)
    assert all(0 < estimate < np.inf for estimate in light_estimates.values())


def test_recommendations_beat_popularity_baseline(spark, large_tables):
    purchases_sql = """
        SELECT customer_unique_id, list(DISTINCT product_id)
        FROM orders_with_buyer JOIN order_items USING (order_id)
        WHERE product_id IS NOT NULL AND order_purchase_timestamp {} '2024-09-01' GROUP BY ALL
    """
    history, holdout = (
        dict(run_reference_sql(large_tables, purchases_sql.format(op)))
        for op in ("<", ">=")
    )
    best_sellers = list(pd.Series(history).explode().value_counts().index)
    pdf = queries.product_recommendations(spark, large_tables).toPandas()
    recommended = pdf.groupby("customer_unique_id").product_id.agg(set).to_dict()

    assert recommended.keys() == history.keys() and len(pdf) == 10 * len(history)
    assert all(len(recommended[buyer] - set(history[buyer])) == 10 for buyer in history)
    hits = baseline_hits = 0
    for buyer in history.keys() & holdout.keys():
        candidates = best_sellers[: 10 + len(history[buyer])]
        baseline = [product for product in candidates if product not in history[buyer]][
            :10
        ]
        hits += not recommended[buyer].isdisjoint(holdout[buyer])
        baseline_hits += not set(baseline).isdisjoint(holdout[buyer])
    assert hits > 1.4 * baseline_hits


def test_buyer_gets_fewer_recommendations_only_when_candidates_run_out(spark):
    purchases = {"all": "abcd", "one": "a", "later": "z"}
    orders = [
        (b, b, "", "2024-09-01" if b == "later" else "2024-01-01") for b in purchases
    ]
    items = [
        (buyer, "1", product)
        for buyer, products in purchases.items()
        for product in products
    ]
    recommended = recommendations.recommend_products(
        make_df(spark, ORDERS, orders),
        make_df(spark, ITEMS, items),
        make_df(spark, CUSTOMERS, [(buyer, buyer) for buyer in purchases]),
        CUTOFF,
    )
    assert to_multiset(recommended, "customer_unique_id", "product_id") == to_multiset(
        ("one", p) for p in "bcd"
    )
    assert to_multiset(recommended, "pick_rank") == to_multiset([(1,), (2,), (3,)])


def test_forecast_total_is_close_to_actual_total(spark, large_tables):
    pdf = queries.category_demand_forecast(spark, large_tables).toPandas()
    assert pdf.forecast_units.sum() == pytest.approx(pdf.actual_units.sum(), rel=0.1)
    assert set(pdf.groupby("product_category_name", dropna=False).size()) == {28}


def test_forecast_beats_mean_baseline_on_large_noisy_dataset(spark):
    rng = np.random.default_rng(5)
    start = date(2023, 1, 2)
    days = np.arange(731)
    daily_factors = (
        (1 + days / 400)
        * np.where(days % 7 >= 5, 0.7, 1.1)
        * np.where(days == 697, 12, 1)
    )
    expected = np.outer(130 / np.arange(1, 21), daily_factors)
    units = rng.poisson(expected * rng.gamma(25, 0.04, expected.shape))
    history = units[:, :703]
    assert history.sum() >= 500_000

    orders = [(f"{day}", "c", "", f"{start + timedelta(day)}") for day in range(731)]
    daily_counts = [
        (f"{day}", f"{category}", int(count))
        for (category, day), count in np.ndenumerate(units)
    ]
    items = make_df(
        spark, "order_id string, product_id string, count int", daily_counts
    )
    items = items.withColumn(
        "price", F.explode(F.array_repeat(F.lit(1.0), F.col("count")))
    )
    products = make_df(
        spark, PRODUCTS, [(f"{category}", f"{category}") for category in range(20)]
    )
    horizon = Period(start + timedelta(703), start + timedelta(730))
    pdf = demand.forecast_demand(
        make_df(spark, ORDERS, orders), items, products, horizon
    ).toPandas()

    means = history.mean(axis=1)[pdf.product_category_name.astype(int)]
    error = (pdf.actual_units - pdf.forecast_units).abs().sum()
    assert (
        len(pdf) == 20 * 28 and error <= 0.75 * (pdf.actual_units - means).abs().sum()
    )


def test_forecast_fits_trend_and_weekly_seasonality_but_ignores_promotion_spike(spark):
    start = date(2024, 1, 1)

    def compute_base_demand(day):
        return round((100 + day) * (0.5 if day % 7 >= 5 else 1))

    units = {
        day: 5_000 if day == 137 else compute_base_demand(day) for day in range(140)
    }
    orders = [(f"{day}", "c", "", f"{start + timedelta(day)}") for day in units]
    items = [
        (f"{day}", "1", "unknown") for day, count in units.items() for _ in range(count)
    ]
    horizon = Period(start + timedelta(140), start + timedelta(153))
    forecast = demand.forecast_demand(
        make_df(spark, ORDERS, orders),
        make_df(spark, ITEMS, items),
        make_df(spark, PRODUCTS),
        horizon,
    )
    rows = forecast.orderBy("forecast_date").collect()
    expected = [compute_base_demand(day) for day in range(140, 154)]
    assert [row.forecast_units for row in rows] == pytest.approx(expected, rel=0.05)


def test_depots_are_centroids_and_beat_top_zip_prefix_baseline(spark, large_tables):
    pdf = queries.depot_placement(spark, large_tables).toPandas()
    coords_by_prefix = {
        row[0]: row[2:]
        for row in run_reference_sql(large_tables, "FROM located_prefixes")
    }
    points = np.array([coords_by_prefix[prefix] for prefix in pdf.zip_code_prefix])
    assigned_depots = pdf[["depot_lat", "depot_lng"]].to_numpy()

    def compute_min_sq_distances(depots):
        return ((points[:, None] - depots[None]) ** 2).sum(axis=2).min(axis=1)

    assigned_sq_distances = ((points - assigned_depots) ** 2).sum(axis=1)
    assert set(pdf.depot) == set(range(1, 13))
    assert assigned_sq_distances == pytest.approx(
        compute_min_sq_distances(np.unique(assigned_depots, axis=0))
    )
    for _, cluster in pdf.groupby("depot"):
        centroid = np.average(points[cluster.index], weights=cluster.customers, axis=0)
        assert assigned_depots[cluster.index[0]] == pytest.approx(centroid, abs=0.02)
    baseline_depots = points[pdf.customers.nlargest(12).index]
    assert assigned_sq_distances @ pdf.customers < 0.6 * (
        compute_min_sq_distances(baseline_depots) @ pdf.customers
    )


def test_injected_anomalies_are_flagged_for_review(spark):
    order_ids = [f"o{n}" for n in range(200)]
    prices = dict.fromkeys(order_ids, 20.0) | {"o1": 2_000.0}
    payments = {order: price + 5 for order, price in prices.items()} | {"o2": 250.0}
    delivery_days = {order: 5 + n % 4 for n, order in enumerate(order_ids)} | {
        "o3": 200
    }
    purchased_at = at("2024-01-01")
    orders = [
        (
            o,
            "c",
            "",
            purchased_at,
            purchased_at,
            None,
            purchased_at + timedelta(delivery_days[o]),
        )
        for o in order_ids
    ]
    scores = anomalies.score_unusual_orders(
        make_df(spark, ORDERS, [*orders, ("bare",)]),
        make_df(
            spark, ITEMS, [(o, "1", "p", "s", None, prices[o], 5.0) for o in order_ids]
        ),
        make_df(
            spark, PAYMENTS, [(o, 1.0, "voucher", 1, payments[o]) for o in order_ids]
        ),
        make_df(spark, CUSTOMERS),
        make_df(spark, PRODUCTS),
    )
    assert scores.where("score >= 0").count() == 201
    assert to_multiset(
        scores.where("needs_review"), "order_id", "main_reason"
    ) == to_multiset([("o1", "price"), ("o2", "payment_gap"), ("o3", "delivery_time")])


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (queries.product_weight_imputation, "estimated_weight_g"),
        (queries.category_demand_forecast, "forecast_units"),
        (queries.depot_placement, "depot"),
        (queries.unusual_order_scores, "score"),
    ],
)
def test_model_outputs_are_finite_for_edge_case_rows(
    spark, awkward_tables, query, column
):
    values = [row[column] for row in query(spark, awkward_tables).collect()]
    assert values and all(0 <= value < np.inf for value in values)


def test_buyer_forecast_beats_constant_baseline_and_identifies_top_spenders(
    spark, large_tables
):
    buyers = queries.buyer_value_forecast(spark, large_tables).toPandas()
    repurchased = buyers.ordered_again.astype(float)
    total_spend = buyers.actual_spend.sum()
    assert (
        (buyers.order_probability - repurchased) ** 2
    ).mean() <= 0.87 * repurchased.var(ddof=0)
    assert buyers.expected_spend.sum() == pytest.approx(total_spend, rel=0.25)
    assert (
        buyers.nlargest(len(buyers) // 5, "expected_spend").actual_spend.sum()
        >= 0.6 * total_spend
    )


def test_buyer_forecast_reports_actuals_without_target_leakage(spark, awkward_tables):
    forecast = sorted(queries.buyer_value_forecast(spark, awkward_tables).collect())
    statement = """
        SELECT customer_unique_id, bool_or(later),
            coalesce(sum(price_cents) FILTER (later), 0) / 100
        FROM (
            SELECT *, order_purchase_timestamp::DATE BETWEEN '2024-09-01' AND '2024-12-31' AS later
            FROM orders_with_buyer LEFT JOIN items_in_cents USING (order_id)
        )
        GROUP BY 1 HAVING min(order_purchase_timestamp) < '2024-09-01'
    """
    expected = (
        connect_duckdb(awkward_tables)
        .sql(prepend_view_definitions(statement))
        .fetchall()
    )
    assert forecast and to_multiset(row[:3] for row in forecast) == to_multiset(
        expected
    )
    assert all(
        0 <= probability <= 1 and 0 <= spend < np.inf
        for *_, probability, spend in forecast
    )

    orders, items, customers = read_tables(
        spark, awkward_tables, ORDERS, ITEMS, CUSTOMERS
    )
    train_orders = merge_by_id(orders).where(F.to_date(PURCHASED_AT) < CUTOFF)
    train_only_forecast = sorted(
        forecast_buyer_value(train_orders, items, customers, BUYER_HORIZON).collect()
    )
    assert np.allclose(
        [row[3:] for row in train_only_forecast],
        [row[3:] for row in forecast],
        rtol=1e-4,
    )
