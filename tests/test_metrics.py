import pytest

from stayflow.operators import metrics
from stayflow.sources import reports

# Published confusion matrices (rows actual short/medium/long, columns predicted).
GOLDEN = {
    "boosting": [[325, 126, 8], [122, 425, 11], [6, 45, 14]],
    "forest": [[323, 114, 22], [121, 374, 63], [13, 31, 21]],
}
GOLDEN_SUMMARY = {
    "boosting": (0.7060998151571165, 0.6975814028660864, 0.6993667151320929, 0.5783),
    "forest": (0.6635859519408502, 0.6833594930433888, 0.6721010424610346, 0.5485),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for model, m in GOLDEN.items():
        for a, row in enumerate(m):
            for p, n in enumerate(row):
                rows += [(model, a, p)] * n
    return spark.createDataFrame(rows, "model string, actual int, predicted int")


def test_golden_summary(golden):
    got = {r.model: r for r in metrics.evaluate(golden).collect()}
    for model, (acc, pw, fw, macro) in GOLDEN_SUMMARY.items():
        r = got[model]
        assert abs(r.accuracy - acc) < 1e-12
        assert abs(r.precision_w - pw) < 1e-12
        assert abs(r.f1_w - fw) < 1e-12
        assert round(r.f1_macro, 4) == macro
        assert abs(r.recall_w - r.accuracy) < 1e-12


def test_golden_per_class(golden):
    got = {(r.model, r.cls): r for r in metrics.per_class_metrics(golden).collect()}
    assert (got[("boosting", 2)].precision, got[("boosting", 2)].recall, got[("boosting", 2)].f1) == (0.4242, 0.2154, 0.2857)
    assert (got[("forest", 0)].precision, got[("forest", 0)].recall, got[("forest", 0)].f1) == (0.7068, 0.7037, 0.7052)
    assert got[("forest", 2)].support == 65


def test_confusion_round_trip(spark, golden, tmp_path):
    counts = metrics.confusion_counts(golden)
    path = reports.write_confusion_report(counts, str(tmp_path / "cm"))
    back = {(r.model, r.actual, r.predicted): r.n for r in reports.read_confusion_report(spark, path).collect()}
    for model, m in GOLDEN.items():
        for a, row in enumerate(m):
            for p, n in enumerate(row):
                assert back[(model, a, p)] == n


def test_metrics_report_round_trip(spark, golden, tmp_path):
    stats = metrics.class_stats(golden)
    path = reports.write_metrics_report(metrics.summary(stats), metrics.per_class(stats), str(tmp_path / "m"))
    back = reports.read_metrics_report(spark, path).filter("model = 'boosting' AND kelas = 'Panjang'").collect()[0]
    assert (back.precision, back.recall, back.f1, back.support) == (0.4242, 0.2154, 0.2857, 65)
    assert back.accuracy == GOLDEN_SUMMARY["boosting"][0] and back.f1_macro == 0.5783


def test_absent_class_and_never_predicted(spark):
    # made-up predictions: class 2 never occurs, class 1 never predicted
    df = spark.createDataFrame([("m", 0, 0), ("m", 1, 0), ("m", 0, 0)], "model string, actual int, predicted int")
    pc = {r.cls: r for r in metrics.per_class_metrics(df).collect()}
    assert pc[1].precision == 0.0 and pc[1].recall == 0.0 and pc[2].support == 0
    mf = metrics.macro_f1(df).collect()[0]
    assert mf.n_classes == 2
    rates = {(r.actual, r.predicted): r.rate for r in metrics.confusion_rates(df).collect()}
    assert rates[(2, 2)] == 0.0 and rates[(1, 0)] == 1.0
    cm = metrics.compare_models(df).collect()
    assert [r.metric for r in cm][0] == "Accuracy" and cm[0].boosting is None


def test_select_best_prefers_boosting_on_tie(spark):
    df = spark.createDataFrame([("forest", 0.5), ("boosting", 0.5), ("zeta", 0.5)], "model string, f1_macro double")
    assert metrics.select_best(df).collect()[0].model == "boosting"


def test_recall_alert_threshold(spark):
    # made-up: 1 long stay of 10 caught -> recall 0.1, alert
    rows = [("m", 2, 2)] + [("m", 2, 0)] * 9
    df = spark.createDataFrame(rows, "model string, actual int, predicted int")
    r = metrics.recall_alert(df).collect()[0]
    assert r.support == 10 and r.recall == 0.1 and r.alert


@pytest.mark.parametrize("name", sorted(__import__("stayflow.plans.oracles", fromlist=["HOLDOUT_SQL"]).HOLDOUT_SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_holdout_metrics_match_duckdb(spark, request, name, folder):
    from stayflow.plans import evaluation, oracles
    from tests.helpers import assert_same_rows, duck

    root = request.getfixturevalue(folder)
    got = getattr(evaluation, name)(spark, root).collect()
    assert_same_rows(got, duck(root, oracles.holdout_sql(name)), digits=12, label=name)
