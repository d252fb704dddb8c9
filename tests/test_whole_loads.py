"""End-to-end tests of jobs that clean, load and report, with hand-computed expected results."""

import pytest

from shopweave.loading.documents import load_documents
from shopweave.model.clean import CleanData
from shopweave.model.documents import flatten_user_devices
from shopweave.plans import campaigns, documents, graph, loads
from shopweave.sources.store import TableStore
from tests.support import (
    parse_timestamp,
    make_campaign,
    make_client_id,
    make_event,
    make_friendships,
    make_message,
    rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write inputs with known data quality issues.

    Campaign 1 is duplicated, campaign 2 has no channel and campaign 3 has no audience size.
    One message ID is not a valid UUID.
    """
    purchase_kwargs = {"purchased": parse_timestamp("01-03")}
    return write_inputs(
        tmp_path_factory.mktemp("delivery"),
        campaigns=[
            make_campaign(1),
            make_campaign(1),
            make_campaign(2, channel=None),
            make_campaign(3, "bulk", started_at=parse_timestamp("01-01")),
        ],
        messages=[
            make_message(1, 1, **purchase_kwargs),
            make_message(2, 2, message_id="no uuid"),
            make_message(3, 1, campaign_id=2, **purchase_kwargs),
            make_message(4, 1, campaign_id=3, message_type="bulk", **purchase_kwargs),
        ],
        events=[make_event(1, 1), make_event(3, 2, price=None)],
        friends=make_friendships((2, 1)),
    )


def test_validated_report_excludes_rejected_campaigns_and_sends(spark, source):
    assert campaigns.campaign_effectiveness(spark, source).collect() == [
        (2, "transactional", 1, 0, 1, 0, 100.0),
        (3, "bulk", 1, 0, 1, 0, 100.0),
        (1, "transactional", 2, 0, 1, 0, 50.0),
    ]
    assert loads.checked_campaign_effectiveness(spark, source).collect() == [
        (1, "transactional", 1, 0, 1, 0, 100.0),
        (3, "bulk", 1, 0, 0, 0, 0.0),
    ]


def test_only_relational_store_rejects_rows(spark, source, tmp_path):
    assert rows(loads.rebuild_and_reconcile_stores(spark, source, str(tmp_path))) == [
        ("behavior", 2, 3, 3, 2, 3),
        ("campaign", 2, 3, 3, 2, 3),
        ("client", 2, 2, 2, 2, 2),
        ("event", 1, 2, 2, 1, 2),
        ("friendship", 1, 1, 1, 1, 1),
        ("message", 2, 4, 4, 2, 4),
        ("product", 2, 2, 2, 2, 2),
        ("user", 3, 3, 3, 3, 3),
    ]
    snapshot = TableStore(spark, tmp_path / "relational").snapshot()
    assert rows(snapshot["campaigns"], "campaign_pk") == [(0,), (3,)]


def test_belongs_to_edges_link_send_to_every_retained_campaign_row(spark, source):
    actual = rows(graph.belongs_to_edges(spark, source), "campaign_pk")
    assert actual == [(0,), (0,), (1,), (1,), (2,), (3,)]


def test_long_device_list_splits_across_documents(
    spark, inputs, tmp_path, monkeypatch, spread_out
):
    monkeypatch.setattr(CleanData, "devices_per_document", 4)
    skewed_messages = [make_message(i, 1, client_id=1000 - i) for i in range(30)]
    other_messages = [make_message(user, user) for user in range(100, 160)]
    expected = [(1, slot, 970 + slot) for slot in range(1, 31)]
    expected += [(user, 1, make_client_id(user)) for user in range(100, 160)]

    flattened_df = documents.user_documents(
        spark, inputs(messages=skewed_messages + other_messages), str(tmp_path)
    )
    assert rows(flattened_df, "user_id", "slot", "client_id") == expected
    snapshot = TableStore(spark, tmp_path).snapshot()
    assert (
        snapshot.row_count("users") == 61
        and len(snapshot["more_devices"].inputFiles()) > 1
    )
    assert all(df.filter("size(devices) > 4").isEmpty() for df in snapshot.values())
    loaded_df = flatten_user_devices(load_documents(spark, str(tmp_path)))
    assert rows(loaded_df, "user_id", "slot", "client_id") == expected
