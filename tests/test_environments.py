from ledgerflow.operators.sandbox import clone_plan
from ledgerflow.sources.environments import Env, layer_locations, review_env_flags


def test_layer_schema_rules():
    for name in ("prod", "UAT", "production"):
        assert Env(name, "db", "base").schema_for("marts") == "marts"
    assert Env("prod", "db", "base").schema_for(None) == "base"
    assert Env("check", "db", "pr_7").schema_for("marts") == "marts_pr_7"
    assert Env("dev", "db", "scratch").schema_for(None) == "scratch"
    assert Env(" Production ", "db", "base").is_production is False
    assert Env("dev", "db", "dbt_cloud_pr_9").is_review and Env("CI", "db", "x").is_review


def test_catalog_rules_match_python_rules(spark):
    targets = spark.createDataFrame(
        [(1, "prod", "DB", "base"), (2, "check", "CI_DB", "pr_7"), (3, "dev", "DEV", "scratch")],
        "target_id long, target_name string, database_name string, schema_name string",
    )
    nodes = spark.createDataFrame(
        [("model.p.x__sales__daily", "x__sales__daily", " other ", " marts ", None), ("model.p.sales", "sales", None, None, "alias_s")],
        "node_id string, model_name string, custom_database string, custom_schema string, alias string",
    )
    got = {(r.target_id, r.node_id): (r.database_name, r.schema_name, r.relation_name) for r in layer_locations(targets, nodes).collect()}
    assert got[(1, "model.p.x__sales__daily")] == ("other", "marts", "x__sales__daily")
    assert got[(2, "model.p.x__sales__daily")] == ("CI_DB", "marts_pr_7", "x__sales__daily")
    assert got[(3, "model.p.sales")] == ("DEV", "scratch", "alias_s")
    flags = {r.target_id: (r.is_production, r.is_review) for r in review_env_flags(targets).collect()}
    assert flags == {1: (True, False), 2: (False, True), 3: (False, False)}


def test_clone_plan_names_and_outcomes(spark):
    targets = spark.createDataFrame(
        [(2, "check", "ci_db", "pr_7"), (3, "dev", "dev", "scratch")],
        "target_id long, target_name string, database_name string, schema_name string",
    )
    cols = (
        "node_id string, model_name string, resource_type string, materialized string, selected boolean, "
        "alias string, custom_database string, custom_schema string, legacy_database string, legacy_schema string, legacy_name string"
    )
    nodes = spark.createDataFrame(
        [
            ("n1", "x__sales__daily", "model", "incremental", True, None, "prod_db", "marts", None, None, None),
            ("n2", "sales", "model", "incremental", True, None, None, None, None, None, None),
            ("n3", "y__fees", "model", "Incremental", True, None, None, None, None, None, None),
            ("n4", "z__refunds", "model", "incremental", True, None, None, None, "legacy", "old", "refunds_v1"),
        ],
        cols,
    )
    relations = spark.createDataFrame(
        [("PROD_DB", "MARTS", "SALES"), ("legacy", "old", "refunds_v1"), ("ci_db", "pr_7", "z__refunds")],
        "database_name string, schema_name string, relation_name string",
    )
    plan = {r.node_id: r for r in clone_plan(targets, nodes, relations).collect()}
    assert set(plan) == {"n1", "n4"}
    n1 = plan["n1"]
    assert (n1.source_database, n1.source_schema, n1.source_table) == ("PROD_DB", "MARTS", "SALES")
    assert (n1.dest_database, n1.dest_schema, n1.dest_table, n1.outcome) == ("CI_DB", "MARTS_PR_7", "X__SALES__DAILY", "cloned")
    assert plan["n4"].outcome == "skipped"
