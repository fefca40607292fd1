"""Single faulty values must neither stop a job nor change other rows' results.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from assetflow.operators import changes as CH
from assetflow.operators import listings as L
from assetflow.operators import views as V
from assetflow.operators.constraints import apply_job_defaults, validate_records
from assetflow.plans import changes as plans
from assetflow.config import output_root
from assetflow.schemas import schema_of
from tests.edge_tables import edge_tables

NOW = dt.datetime(2024, 7, 1, 8)


def requests(spark, *bodies, op="create", target=None):
    rows = [(i, NOW, "job", op, target, body) for i, body in enumerate(bodies, 1)]
    return spark.createDataFrame(rows, schema_of("change_requests"))


def test_device_count_beyond_its_column(spark):
    t = edge_tables(spark)
    bodies = ('{"title": "Big", "device_count": 3000000000}', '{"title": "Small", "device_count": 3}')
    created = CH.create_jobs(requests(spark, *bodies), t["jobs"])
    assert [(r.seq, r.accepted) for r in created.outcome.orderBy("seq").collect()] == [(1, False), (2, True)]
    updated = CH.update_jobs(requests(spark, *bodies, op="update", target=1), t["jobs"])
    assert [(r.id, r.device_count) for r in updated.outcome.collect()] == [(1, 3)]
    filled = apply_job_defaults(requests(spark, *bodies)).orderBy("seq").collect()
    assert [r.device_count for r in filled] == [None, 3]


def test_search_terms_with_wildcards_and_backslashes(spark):
    t = edge_tables(spark)
    found = lambda q: sorted(r.id for r in L.search_devices(t["devices"], q).collect())
    assert found("buro%") == found("BÜR_") == [3]
    assert found("hall_a") == [1, 2]
    assert found("a\\b") == found("a\\b%") == []
    assert sorted(r.id for r in L.filter_jobs(t["jobs"], search="muller%g").collect()) == [1, 2]


def test_assigned_device_without_a_row_has_no_name(spark):
    t = edge_tables(spark)
    lost = spark.createDataFrame([(9, 5, 77, None, None, "assigned", None, None)], schema_of("job_devices"))
    rows = {r.id: r for r in V.active_jobs(t["jobs"], t["job_devices"].unionByName(lost), t["devices"]).collect()}
    assert (rows[5].assigned_devices, rows[5].device_names) == (1, None)
    assert (rows[1].assigned_devices, rows[1].device_names) == (2, "Mixer, Panel")


def test_roles_by_privileges(spark):
    rows = [
        ("ann", "b", "Y", "N", "N", "N", "N"), ("ann", "a", "N", "Y", "N", "N", "N"), ("bob", "%", "Y", "Y", "Y", "Y", "Y"),
        ("cyd", "%", "N", "Y", "Y", "Y", "Y"), ("dee", "%", "N", "N", "Y", "Y", "Y"),
    ]
    got = {r.username: (r.host, r.role) for r in L.classify_roles(spark.createDataFrame(rows, schema_of("accounts"))).collect()}
    assert got == {"ann": ("a", "viewer"), "bob": ("%", "admin"), "cyd": ("%", "manager"), "dee": ("%", "limited")}


def test_audit_rows_gather_in_one_table(spark, data_dir):
    before = [plans.run_audit_changes(spark, f"{data_dir}/sf0.001").count() for _ in range(2)]
    table = spark.read.parquet(f"{output_root(spark)}/audit_log")
    assert table.count() >= sum(before) > 0 and table.select("run").distinct().count() >= 2


def test_a_repeated_key_is_malformed_unless_the_session_allows_it(spark):
    """The body is made up for the test."""
    name = "spark.sql.variant.allowDuplicateKeys"
    log = requests(spark, '{"title": "x", "title": "y"}')
    valid = [validate_records(log).first()["valid"]]
    spark.conf.set(name, "true")
    try:
        created = CH.create_jobs(log, edge_tables(spark)["jobs"]).tables["jobs"].where("title = 'y'")
        valid.append(created.count() == 1)
    finally:
        spark.conf.unset(name)
    assert valid == [False, True]
