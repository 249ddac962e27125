"""Test that the per-file report aggregates tokens with a single-level hash map."""

from lexitally.plans import reports
from lexitally.session import temporary_settings
from lexitally.sources.scratch import materialize


def test_token_aggregation_skips_fast_hash_map(spark, odd_dir, monkeypatch, capsys):
    def explain_and_materialize(df):
        df.explain("codegen")
        return materialize(df)

    monkeypatch.setattr(reports, "materialize", explain_and_materialize)
    original_conf = spark.conf.getAll
    with temporary_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        reports.document_report(spark, odd_dir)

    generated_code = capsys.readouterr().out
    assert "hashAgg" in generated_code and "FastHashMap" not in generated_code
    assert spark.conf.getAll == original_conf
