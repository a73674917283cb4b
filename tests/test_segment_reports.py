"""Every segment report on one hand-made table of ten customers."""

import math

import pytest

from tillroll.operators import clustering, profiling, segments

# customer, monetary, frequency, recency, cluster, segment; clusters 1 and 2 share a name.
CUSTOMERS = [
    ("a", 900.0, 9, 2, 0, "VIP Customers"), ("b", 1100.0, 12, 4, 0, "VIP Customers"),
    ("c", 50.0, 1, 200, 1, "At-Risk Customers"), ("d", 70.0, 2, 220, 1, "At-Risk Customers"),
    ("e", 30.0, 1, 240, 1, "At-Risk Customers"), ("f", 90.0, 2, 260, 2, "At-Risk Customers"),
    ("g", 200.0, 3, 40, 3, "Segment 3"), ("h", 220.0, 3, 50, 3, "Segment 3"),
    ("i", 240.0, 5, 60, 3, "Segment 3"), ("j", 100.0, 2, 70, 3, "Segment 3"),
]
RISK, VIP, OTHER = "At-Risk Customers", "VIP Customers", "Segment 3"


@pytest.fixture(scope="module")
def segmented(spark):
    rows = [(*c, f"about {c[-1]}") for c in CUSTOMERS]
    return spark.createDataFrame(rows, "customer_id string, monetary double, frequency long, recency long, "
                                       "cluster int, segment string, segment_description string").repartition(3)


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_cluster_reports(segmented):
    assert rows(clustering.cluster_distribution(segmented)) == [(0, 2, 20.0), (1, 3, 30.0), (2, 1, 10.0), (3, 4, 40.0)]
    assert rows(segments.cluster_profiles(segmented)) == [
        (0, 1000.0, 10.5, 3.0), (1, 50.0, 1.33, 220.0), (2, 90.0, 2.0, 260.0), (3, 190.0, 3.25, 55.0)]


def test_segment_distribution(segmented):
    assert rows(segments.segment_distribution(segmented)) == [
        (RISK, f"about {RISK}", 4, 40.0, 1), (OTHER, f"about {OTHER}", 4, 40.0, 2), (VIP, f"about {VIP}", 2, 20.0, 3)]


def test_segment_summary(segmented):
    found = {r.segment: r.asDict() for r in segments.segment_summary(segmented).collect()}
    assert found[RISK] == {
        "segment": RISK, "customer_count": 4, "avg_monetary": 60.0, "total_monetary": 240.0, "median_monetary": 60.0,
        "avg_frequency": 1.5, "median_frequency": 1.5, "avg_recency": 230.0, "median_recency": 230.0,
        "revenue_share_pct": 8.0}
    assert found[VIP] == {
        "segment": VIP, "customer_count": 2, "avg_monetary": 1000.0, "total_monetary": 2000.0,
        "median_monetary": 1000.0, "avg_frequency": 10.5, "median_frequency": 10.5, "avg_recency": 3.0,
        "median_recency": 3.0, "revenue_share_pct": 66.7}
    assert found[OTHER]["median_monetary"] == 210.0 and found[OTHER]["revenue_share_pct"] == 25.3


def test_dashboard_and_rankings(segmented):
    found = {r.segment: tuple(r)[1:] for r in segments.segment_dashboard(segmented).collect()}
    assert found == {RISK: ("Customers", 4, 60.0, 1.5, 230.0, 240.0, 8.0),
                     VIP: ("Customers", 2, 1000.0, 10.5, 3.0, 2000.0, pytest.approx(200 / 3)),
                     OTHER: ("3", 4, 190.0, 3.25, 55.0, 760.0, pytest.approx(76 / 3))}
    assert rows(segments.top_segments(segments.segment_summary(segmented), n=2)) == [
        ("customers", 1, OTHER, 4.0, 190.0), ("customers", 2, RISK, 4.0, 60.0),
        ("revenue", 1, VIP, 2000.0, 66.7), ("revenue", 2, OTHER, 760.0, 25.3)]


def test_at_risk_and_overview(segmented):
    assert rows(segments.at_risk_summary(segmented)) == [(4, 230.0, 240.0)]
    assert rows(segments.at_risk_summary(segmented.where("cluster = 0"))) == []
    assert rows(segments.segmentation_overview(segmented)) == [(10, 4, 3, 300.0, 4.0, 114.6)]


def test_density_curves(segmented):
    curves = {}
    for r in profiling.density_by_group(segmented, ["monetary"], "cluster").collect():
        curves.setdefault(r.cluster, []).append((r.x, r.density))
    for cluster, share in ((0, 0.2), (1, 0.3), (3, 0.4)):
        points = sorted(curves[cluster])
        own = [c[1] for c in CUSTOMERS if c[4] == cluster]
        mean = sum(own) / len(own)
        width = math.sqrt(sum((x - mean) ** 2 for x in own) / (len(own) - 1)) * len(own) ** -0.2
        area = sum((b[0] - a[0]) * (a[1] + b[1]) / 2 for a, b in zip(points, points[1:]))
        assert area == pytest.approx(share, abs=0.005)  # the curves add up to that of all customers
        x, density = points[100]
        kernel = sum(math.exp(-0.5 * ((x - v) / width) ** 2) for v in own) / (10 * width * math.sqrt(2 * math.pi))
        assert density == pytest.approx(kernel, rel=0.02)
