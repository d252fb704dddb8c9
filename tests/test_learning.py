"""Test the ML models for holdout accuracy, data leakage and recovery of simulated effects."""

import random
from collections import defaultdict
from datetime import timedelta
from statistics import mean

import pytest

from shopweave.learning import tastes
from shopweave.plans import learning, season
from shopweave.sources.raw import RawInputs
from shopweave.sources.store import TableStore
from tests import awkward
from tests.support import (
    assert_same_rows,
    parse_timestamp,
    make_campaign,
    connect_duckdb,
    make_event,
    make_friendships,
    make_message,
    rows,
)


def read_evaluation(spark, store_path):
    return TableStore(spark, store_path).snapshot()[learning.EVALUATION].collect()


def test_recommendations_beat_popularity_baseline_on_holdout(spark, data_dir, tmp_path):
    source = str(data_dir / "sf0.01")
    recommended, train, holdout, users_by_product = (defaultdict(set) for _ in range(4))
    for user, _, product, _ in rows(
        learning.learned_product_recommendations(spark, source, str(tmp_path))
    ):
        recommended[user].add(product)
    for user, product, event_time in (
        connect_duckdb(source)
        .sql("SELECT user_id, product_id, event_time FROM raw_events")
        .fetchall()
    ):
        if event_time < parse_timestamp("02-01"):
            train[user].add(product)
            users_by_product[product].add(user)
        else:
            holdout[user].add(product)

    assert recommended.keys() == train.keys()
    assert all(
        len(products & users_by_product.keys() - train[user]) == 10
        for user, products in recommended.items()
    )
    popular = sorted(
        users_by_product, key=lambda product: (-len(users_by_product[product]), product)
    )
    returning_users = train.keys() & holdout.keys()
    hit_rate = mean(bool(recommended[user] & holdout[user]) for user in returning_users)
    baseline = mean(
        not holdout[user].isdisjoint([p for p in popular if p not in train[user]][:10])
        for user in returning_users
    )
    assert hit_rate > baseline + 0.05
    assert tuple(*read_evaluation(spark, tmp_path)) == pytest.approx(
        (len(returning_users), hit_rate, baseline)
    )


def test_recommendations_match_brute_force_scoring(spark, inputs):
    rng = random.Random(5)
    category_codes = ["home.lamp", "Home", "kids.toys", "sport", None, "..."]

    def make_random_event(user):
        product = (
            min(rng.randrange(10), rng.randrange(10)) * 6
            + rng.choice([user, user, *range(6)]) % 6
        )
        return make_event(
            user,
            product,
            category_id=product % 6,
            category_code=category_codes[product % 6],
        )

    events = [make_random_event(user) for user in [*range(30)] * 5 + [99] * 900]
    model = tastes.train(
        RawInputs(spark, inputs(events=events)).events, TableStore(spark)
    )

    interactions = {(row["user_id"], row["product_id"]) for row in events}
    department = {product: max(product % 6, 1) for _, product in interactions}
    prior_weight = model.notes["prior_weight"]
    expected = []
    for user in {user for user, _ in interactions}:
        user_products = [product for viewer, product in interactions if viewer == user]
        scores = {}
        for product in department.keys() - user_products:
            dept_interactions = [
                other
                for _, other in interactions
                if department[other] == department[product]
            ]
            user_dept_count = sum(
                department[other] == department[product] for other in user_products
            )
            scores[product] = (
                dept_interactions.count(product)
                * (
                    user_dept_count / len(dept_interactions)
                    + prior_weight / len(interactions)
                )
                / (len(user_products) + prior_weight)
            )
        top_k = sorted(scores.items(), key=lambda item: (-item[1], item[0]))[:5]
        expected += [(user, rank, *item) for rank, item in enumerate(top_k, 1)]
    assert_same_rows(rows(tastes.recommend(model, k=5)), expected)


def test_recommendations_ignore_holdout_events(spark, inputs):
    source = inputs(
        events=[
            make_event(1, 1),
            make_event(2, 2),
            make_event(1, 2, "02-01"),
            make_event(3, 3, "02-01"),
        ]
    )
    recommendations_df = learning.learned_product_recommendations(spark, source)
    assert rows(recommendations_df, "user_id", "place", "product_id") == [
        (1, 1, 2),
        (2, 1, 1),
    ]


def test_open_model_auc_and_calibration_on_holdout(spark, data_dir, tmp_path):
    predictions = rows(
        learning.message_open_model(spark, str(data_dir / "sf0.01"), str(tmp_path))
    )
    positive_scores, negative_scores = (
        [probability for _, opened, probability in predictions if opened == label]
        for label in (True, False)
    )
    auc = (
        sum(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        / len(positive_scores)
        / len(negative_scores)
    )
    assert auc > 0.65
    assert mean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(predictions), abs=0.05
    )
    assert read_evaluation(spark, tmp_path)[0].area_under_roc == pytest.approx(auc)


def test_open_model_has_no_target_leakage(spark, inputs):
    tables = awkward.tables(seed=3)
    holdout_fields = {"sent_at": parse_timestamp("02-05"), "user_id": 123}
    outcome_fields = {
        "opened": parse_timestamp("02-06"),
        "clicked": parse_timestamp("02-06"),
        "platform": "phone",
        "updated_at": parse_timestamp("02-09"),
    }
    message_pair = [
        make_message(1, **holdout_fields),
        make_message(2, **holdout_fields, **outcome_fields),
    ]
    cold_start_message = make_message(
        3,
        user_id=-1,
        sent_at=parse_timestamp("02-05"),
        campaign_id=-1,
        channel="pigeon",
    )
    source = inputs(
        messages=[*message_pair, cold_start_message, *tables["messages"]],
        campaigns=tables["campaigns"],
    )

    predictions = {
        key: rest for key, *rest in rows(learning.message_open_model(spark, source))
    }
    (first_label, first_score), (second_label, second_score) = (
        predictions[row["message_id"]] for row in message_pair
    )
    assert (first_label, second_label, first_score) == (False, True, second_score)
    assert cold_start_message["message_id"] in predictions
    assert all(0 < probability < 1 for _, probability in predictions.values())


def test_open_model_predicts_50_percent_without_training_data(spark, inputs):
    predictions_df = learning.message_open_model(
        spark, inputs(messages=[make_message(1, sent_at=parse_timestamp("02-01"))])
    )
    assert rows(predictions_df, "opened", "probability") == [
        (False, pytest.approx(0.5))
    ]


def test_uplift_model_identifies_persuadable_users(spark, inputs, tmp_path):
    """Simulate a treatment effect only for users with friends.

    They purchase after most bulk messages. Other users have the same overall
    purchase rate, independent of treatment.
    """
    rng = random.Random(6)
    persuadable_users = range(200)
    unaffected_users = range(200, 400)
    messages, events = [], []
    for user in [*persuadable_users, *unaffected_users]:
        for week in range(1, 17):
            day = parse_timestamp("03-02") - timedelta(weeks=week)
            is_treated = rng.random() < 0.3
            if is_treated:
                messages.append(
                    make_message(len(messages), user, message_type="bulk", sent_at=day)
                )
            if rng.random() < (0.7 * is_treated if user in persuadable_users else 0.21):
                events.append(
                    make_event(
                        user, kind="purchase", event_time=day + timedelta(days=1)
                    )
                )
    source = inputs(
        campaigns=[make_campaign(1, "bulk", started_at=parse_timestamp("01-01"))],
        messages=messages,
        events=events,
        friends=make_friendships(
            *((user, user + 1) for user in persuadable_users[::2])
        ),
    )

    estimates = learning.campaign_uplift_model(
        spark, source, str(tmp_path), season.SEASON_END, min_uplift=0.25
    ).collect()
    assert len(estimates) == 400
    assert {row.user_id for row in estimates if row.worth_messaging} == set(
        persuadable_users
    )
    observed_uplift = {
        row.worth_messaging: row.observed_uplift
        for row in read_evaluation(spark, tmp_path)
    }
    assert observed_uplift[True] > 0.4 > 0.2 > abs(observed_uplift[False])


def test_trial_uplift_model_generalizes_to_unseen_users(spark, data_dir, tmp_path):
    estimates_df = learning.trial_uplift_model(
        spark, str(data_dir / "sf0.1"), str(tmp_path)
    )
    assert estimates_df.count() == estimates_df.select("user_id").distinct().count()
    groups = {row.worth_messaging: row for row in read_evaluation(spark, tmp_path)}
    assert groups[True].observed_uplift > 0.03 > groups[False].observed_uplift, groups
    assert groups[True].predicted_uplift == pytest.approx(
        groups[True].observed_uplift, abs=0.02
    )
