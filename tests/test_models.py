"""Evaluate models on held-out rows and on synthetic data with known patterns. All names are fictional."""

import random
import string
from pathlib import Path

import numpy as np
import pytest

from feedloom.definitions import definition
from feedloom.plans.history.trends import indicator_forecast
from feedloom.plans.learning.categories import (
    apply_rules,
    learn_rules,
    suggest_category,
)
from feedloom.plans.learning.cinema_gaps import (
    impute_seats,
    predict_flag,
    predict_incaa_flag,
    predict_seats,
)
from feedloom.plans.learning.towns import town_segments
from feedloom.plans.learning.training import load_model
from feedloom.plans.quality.addresses import (
    standardize_address_entries,
    standardize_addresses,
)
from feedloom.register import FEEDS
from tests.odd_tables import feed_schema
from tests.support import collect_sorted, run_sql, make_arrow_table, write_tables

SEATS_PER_SCREEN = {"Privado": 100, "Público": 400, None: 250}
UNSEEN_FEED = "sector string, categoria string, pantallas int", [
    ("never seen", None, 2_000_000_000),
    (None, "x", 1),
]


def get_train_test_with_feed_columns(result_df, folder, source=None):
    query = f"WITH {definition('feed_rows')} SELECT source, row_no, nombre, sector FROM common_rows"
    pdf = run_sql(folder, query).to_pandas()
    pdf = (
        result_df.toPandas()
        .merge(pdf[pdf.source == source] if source else pdf)
        .fillna({"sector": ""})
    )
    return pdf[pdf.role == "train"], pdf[pdf.role == "test"]


def test_seat_imputation_is_comparable_to_sector_median_baseline(
    spark, frame, data_dir, warehouse
):
    train, test = get_train_test_with_feed_columns(
        impute_seats(spark, data_dir, target=warehouse.root), data_dir, "cines"
    )
    medians = (train.butacas / train.pantallas).groupby(train.sector).median()
    baseline_mae = (
        (test.sector.map(medians) * test.pantallas - test.butacas).abs().mean()
    )
    mae = (test.predicted_butacas - test.butacas).abs().mean()
    assert mae <= 1.1 * baseline_mae
    assert warehouse.read("seat_model").first()[:3] == pytest.approx(
        (len(test), mae, baseline_mae)
    )
    unseen_predictions_df = predict_seats(
        load_model(warehouse, "seat_model"), frame(*UNSEEN_FEED)
    )
    assert all(
        0 < row.predicted_butacas < float("inf")
        for row in unseen_predictions_df.collect()
    )


def test_flag_prediction_is_comparable_to_sector_rate_baseline(
    spark, frame, data_dir, warehouse
):
    predictions_df = predict_incaa_flag(spark, data_dir, target=warehouse.root)
    train, test = get_train_test_with_feed_columns(predictions_df, data_dir, "cines")
    baseline_brier = (
        (test.sector.map(train.groupby("sector").label.mean()) - test.label) ** 2
    ).mean()
    brier = ((test.probability - test.label) ** 2).mean()
    assert brier <= 1.05 * baseline_brier
    assert warehouse.read("incaa_model").first()[:3] == pytest.approx(
        (len(test), brier, baseline_brier)
    )
    unseen_predictions_df = predict_flag(
        load_model(warehouse, "incaa_model"), frame(*UNSEEN_FEED)
    )
    assert all(0 <= row.probability <= 1 for row in unseen_predictions_df.collect())
    assert collect_sorted(predict_incaa_flag(spark, data_dir)) == collect_sorted(
        predictions_df
    )


def test_category_accuracy_meets_first_word_baseline(spark, frame, data_dir, warehouse):
    train, test = get_train_test_with_feed_columns(
        suggest_category(spark, data_dir, target=warehouse.root), data_dir
    )
    train_keys, test_keys = (
        pdf.source + pdf.nombre.str.split(" ").str[0] for pdf in (train, test)
    )
    mode_by_first_word = train.categoria.groupby(train_keys).agg(
        lambda categories: categories.mode()[0]
    )
    baseline_accuracy = (test_keys.map(mode_by_first_word) == test.categoria).mean()
    accuracy = (test.suggested == test.categoria).mean()
    assert accuracy >= baseline_accuracy
    assert warehouse.read("category_quality").first()[:] == pytest.approx(
        (len(test), accuracy)
    )
    unseen_predictions_df = apply_rules(
        warehouse.read("category_rules"),
        frame("source string, nombre string", [("teatros", "***")]),
    )
    assert unseen_predictions_df.first().suggested == train.categoria.mode()[0]


def test_learns_category_from_fifth_word(frame):
    counts = {"Escolar": 20, "Popular": 60}
    rows = [
        ("bibliotecas", f"Biblioteca de la {n} {label}", label)
        for label in counts
        for n in range(counts[label])
    ]
    rules_df = learn_rules(
        frame("source string, nombre string, categoria string", rows)
    )
    unseen_df = frame(
        "source string, nombre string",
        [("bibliotecas", f"Biblioteca de la Nueva {label}") for label in counts],
    )
    assert [
        row[-1] for row in collect_sorted(apply_rules(rules_df, unseen_df))
    ] == list(counts)


def test_low_support_rule_does_not_override_high_support_rule(frame):
    examples = [("Biblioteca Mayor", "Popular")] * 70 + [
        ("Biblioteca Mayor", "Escolar")
    ] * 30
    rows = [
        ("bibliotecas", *example)
        for example in examples + [("Biblioteca Sol", "Escolar")] * 5
    ]
    rules_df = learn_rules(
        frame("source string, nombre string, categoria string", rows)
    )
    unseen_df = frame(
        "source string, nombre string", [("bibliotecas", "Biblioteca Mayor Sol")]
    )
    assert apply_rules(rules_df, unseen_df).first().suggested == "Popular"


def test_forecasts_match_least_squares_fit(spark, data_dir):
    keys = ["source", "categoria", "provincia"]
    series = (
        run_sql(data_dir, "FROM venue_snapshots")
        .to_pandas()
        .groupby([*keys, "snapshot_date"])
        .size()
    )
    for fit in indicator_forecast(spark, data_dir).collect():
        counts = series[fit[:3]]
        coefficients = np.polyfit(
            [(day - fit.forecast_date).days for day in counts.index], counts, 1
        )
        assert (fit.slope_per_day, fit.forecast) == pytest.approx(
            tuple(coefficients), abs=1e-8
        )


def test_towns_are_assigned_to_nearest_centroid(spark, data_dir):
    towns = town_segments(spark, data_dir).toPandas()
    shares = towns.filter(like="share_")
    centroids = shares.groupby(towns.segment).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3] and towns.n_venues.min() >= 5
    assert np.allclose(shares.sum(axis=1), 1)
    assert (distances.argmin(axis=1) == towns.segment).mean() >= 0.99


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic feeds where sector determines seats and flag, name the category, and town code the venue mix."""
    rng, tables = random.Random(2), {}
    for feed_index, feed in enumerate(FEEDS):
        records = [
            {},
            {
                "nombre": "🎭",
                "pantallas": "dos",
                "butacas": "2000000000",
                "cod_localidad": "s/d",
            },
        ]
        for town in range(40):
            for _ in range(
                (20 if town % 4 in (feed_index, 3) else 1) + rng.randrange(2)
            ):
                sector = rng.choice(list(SEATS_PER_SCREEN))
                category = rng.choice("AB")
                screens = rng.randrange(1, 9)
                record = {
                    "cod_localidad": town,
                    "nombre": f"Sala {category} {rng.random()}",
                    "categoria": category,
                }
                record |= {
                    "sector": sector,
                    "pantallas": screens,
                    "butacas": screens * SEATS_PER_SCREEN[sector],
                }
                records.append(
                    record | {"espacio_incaa": "Si" if sector == "Público" else "No"}
                )
        rows = [
            (n, *(str(record.get(name)) for name in feed.headers))
            for n, record in enumerate(records)
        ]
        tables[f"feed_{feed.name}"] = make_arrow_table(feed_schema(feed), rows)
    return write_tables(tmp_path_factory.mktemp("planted"), tables)


@pytest.mark.parametrize(
    ("job", "is_right"),
    [
        (impute_seats, "abs(predicted_butacas / butacas - 1) < 0.01"),
        (predict_incaa_flag, "abs(probability - label) < 0.05"),
        (suggest_category, "suggested = categoria"),
    ],
)
def test_learned_synthetic_pattern_generalizes_to_test_set(
    spark, planted_dir, job, is_right
):
    assert collect_sorted(
        job(spark, planted_dir).where("role = 'test'").selectExpr(is_right).distinct()
    ) == [(True,)]


def test_segments_recover_synthetic_town_clusters(spark, planted_dir):
    pairs = collect_sorted(
        town_segments(spark, planted_dir)
        .selectExpr("cod_localidad % 4", "segment")
        .distinct()
    )
    assert sorted(segment for _, segment in pairs) == [0, 1, 2, 3]


def test_street_names_use_most_common_spelling_per_town(spark, tmp_path):
    raw_addresses = [
        (1, "Av. Güemes 10"),
        (1, "AVDA GUEMES 12 BIS, PB"),
        (1, "Sol y Güemes"),
        (2, "guemes s/n"),
        (None, "GUEMES 1"),
        (1, "s/d"),
        (1, "Ruta 3 KM.45 entre guemes y Pje. Sol - Centro"),
    ]
    venues = make_arrow_table(
        "id bigint, cod_localidad int, domicilio string",
        [(n, *row) for n, row in enumerate(raw_addresses)],
    )
    standardized_df = standardize_addresses(
        spark, write_tables(tmp_path, {"stored_venues": venues})
    )
    assert [(*row[3:9], row[-1]) for row in collect_sorted(standardized_df)] == [
        ("Avenida", "Güemes", "10", None, None, None, "Avenida Güemes 10"),
        ("Avenida", "Güemes", "12 bis", None, None, "PB", "Avenida Güemes 12 bis, PB"),
        (None, "Sol", None, None, "Güemes", None, "Sol y Güemes"),
        (None, "guemes", "s/n", None, None, None, "guemes s/n"),
        (None, "GUEMES", "1", None, None, None, "GUEMES 1"),
        (None,) * 7,
        (
            "Ruta",
            "3",
            "km 45",
            None,
            "Güemes",
            None,
            "Ruta 3 km 45 entre Güemes y Pasaje Sol - Centro",
        ),
    ]


def test_missing_street_type_is_filled_only_when_unambiguous_in_town(spark, tmp_path):
    expected = {
        (1, "Av. Güemes 10"): "Avenida Güemes 10",
        (1, "Güemes 12"): "Avenida Güemes 12",
        (1, "Luna y GUEMES"): "Luna y Avenida Güemes",
        (1, "Pje. Sol 1"): "Pasaje Sol 1",
        (1, "Calle Sol 2"): "Calle Sol 2",
        (1, "Sol 3"): "Sol 3",
        (2, "Güemes 5"): "Güemes 5",
        (None, "Güemes 6"): "Güemes 6",
        (1, None): None,
    }
    entries = make_arrow_table(
        "id bigint, cod_localidad int, domicilio string",
        [(n, *row) for n, row in enumerate(expected)],
    )
    standardized_df = standardize_address_entries(
        spark, write_tables(tmp_path, {"address_entries": entries})
    )
    assert [row[-1] for row in collect_sorted(standardized_df)] == list(
        expected.values()
    )
