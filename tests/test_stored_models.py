"""End-to-end CLI tests: clean the inputs, load the three data models and query each one."""

import pytest

from shopweave import cli
from shopweave.plans import stored
from shopweave.plans.sql import build_query
from tests.support import assert_matches_sql, bind_season_close, rows, run_ahead


def build_report_section_sql(section: str, columns: str) -> str:
    return f"""SELECT {columns} FROM ({build_query("category_search_report")})
               JOIN (SELECT product_pk, category_id FROM ({build_query("product_documents")}))
               USING (product_pk)
               WHERE section = '{section}'"""


REFERENCE_QUERIES = {
    "relational_campaign_effectiveness": build_query("campaign_effectiveness"),
    "relational_friend_purchases": build_query("friend_purchase_recommendations"),
    "relational_search": build_report_section_sql(
        "all_terms", "product_pk AS product_card_pk, product_id, brand, category_code"
    ),
    "document_purchase_cohorts": build_query("social_purchase_cohorts"),
    "document_session_views": build_query("session_views"),
    "document_search": build_report_section_sql(
        "term_share", "product_pk, product_id, brand, category_id, category_code, score"
    ),
    "graph_post_message_purchases": (
        f"SELECT * FROM ({build_query('post_message_purchases')}) WHERE campaign_id = 57"
    ),
    "graph_friend_interests": build_query("friend_interest_recommendations"),
    "graph_search": build_report_section_sql("bm25", "product_pk, brand, score"),
}


@pytest.fixture(scope="module")
def models(spark, awkward_dir, tmp_path_factory):
    models_dir = tmp_path_factory.mktemp("models")
    for job, source, location in [
        ("clean-and-export-all", awkward_dir, "export"),
        ("publish-model", awkward_dir, "relational"),
        ("load-document-export", f"{models_dir}/export/document", "document"),
        ("load-graph-export", f"{models_dir}/export/graph", "graph"),
    ]:
        cli.main([job, source, "--location", f"{models_dir}/{location}"], spark)
    return models_dir


@pytest.fixture(scope="module")
def stored_comparisons(request, spark, models, awkward_dir):
    def assert_matches_reference(name: str) -> None:
        result_df = bind_season_close(getattr(stored, name))(
            spark, f"{models}/{name.split('_')[0]}"
        )
        assert_matches_sql(result_df, REFERENCE_QUERIES[name], awkward_dir)

    with run_ahead(request, assert_matches_reference) as futures:
        yield futures


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_stored_model_matches_reference_sql_on_raw_inputs(
    name, stored_comparisons, request
):
    stored_comparisons[request.node.nodeid].result()


def test_cli_passes_options_to_job_and_writes_output(spark, models, tmp_path):
    output_path = str(tmp_path / "result")
    cli.main(
        [
            "graph-friend-interests",
            f"{models}/graph",
            "--user-id",
            "123",
            "--k",
            "2",
            "--output",
            output_path,
        ],
        spark,
    )
    assert rows(spark.read.parquet(output_path), "user_id", "place") == [
        (123, 1),
        (123, 2),
    ]


def test_tables_can_be_queried_by_name(spark, models, capsys):
    cli.main(
        [
            "run-sql",
            f"{models}/relational",
            "SELECT max(friend2) FROM friends WHERE friend1 = 904",
        ],
        spark,
    )
    assert "|905" in capsys.readouterr().out


def test_missing_model_raises_key_error(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'campaigns'"):
        cli.main(["relational-campaign-effectiveness", str(tmp_path)], spark)


def test_write_job_requires_location(spark, awkward_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["clean-and-export-all", awkward_dir], spark)
    assert "--location" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert f"usage: shopweave {name}" in capsys.readouterr().out
