"""Test the graph jobs against pure-Python reference implementations."""

from collections import defaultdict
from statistics import fmean

import pytest

from attribution_audit.graph.identity import (
    FRAUD_IDENTIFIERS,
    device_identity_clusters,
    hops_to_fraud,
)
from attribution_audit.graph.site_risk import site_risk_propagation
from attribution_audit.operators.components import connected_components
from attribution_audit.operators.distances import expand_frontier
from attribution_audit.sinks.files import FileSystemClient
from attribution_audit.sinks.workspace import StagingArea
from tests.builders import event, verdict, write_tables
from tests.compare import assert_rows, database, rows


@pytest.fixture(scope="module")
def chains_dir(tmp_path_factory):
    """Write a device chain with flagged endpoints and a cycle, a high-degree IMEI, and non-linking placeholder IDs."""
    chain = [
        event(f"c{n}", imei=f"h{n + offset}", site_id=f"s{n + offset}")
        for n in range(13)
        for offset in (0, 1)
    ]
    cycle = [event("loop", imei=imei, os="iOS") for imei in ("h2", "h4")]
    hub = [event(f"k{n}", imei="crowded") for n in range(200)]
    placeholders = [event("00-0", imei=imei) for imei in ("h0", "crowded")] + [
        event(d, imei="000") for d in ("c0", "alone")
    ]
    fraud = [
        verdict("c0", idfa="h5"),
        verdict("c12"),
        verdict("k7"),
        verdict("c5", fraud_reason=None),
    ]
    return write_tables(
        tmp_path_factory.mktemp("chains"), chain + cycle + hub + placeholders, fraud
    )


@pytest.fixture(params=["chains_dir", "messy_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def is_valid_identifier(identifier):
    return bool((identifier or "").strip("0-"))


def members(data_dir, table, column):
    """Group (device_id, os) pairs by column value, skipping null and placeholder device IDs and values."""
    groups = defaultdict(set)
    for device_id, os, value in (
        database(data_dir)
        .sql(f"SELECT device_id, os, {column} FROM {table}")
        .fetchall()
    ):
        if is_valid_identifier(device_id) and is_valid_identifier(value):
            groups[value].add((device_id, os))
    return groups


def flagged(data_dir):
    verdicts = database(data_dir).sql(
        "SELECT device_id, os FROM fraud_records WHERE fraud_reason IS NOT NULL"
    )
    return set(verdicts.fetchall())


def build_adjacency(groups):
    adjacency = defaultdict(set)
    for group in groups:
        for device in group:
            adjacency[device] |= group
    return adjacency


def compute_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for device in queue:
        for neighbor in adjacency.get(device, set()) - distances.keys():
            distances[neighbor] = distances[device] + 1
            queue.append(neighbor)
    return distances


def test_clusters_include_all_transitively_linked_devices(spark, data_dir):
    link_columns = [
        ("inapp_events", "imei"),
        *(("fraud_records", column) for column in FRAUD_IDENTIFIERS),
    ]
    adjacency = build_adjacency(
        group for link in link_columns for group in members(data_dir, *link).values()
    )
    devices = (
        members(data_dir, "inapp_events", "'all'")["all"]
        | members(data_dir, "fraud_records", "'all'")["all"]
    )
    fraud_devices, expected = flagged(data_dir), []
    for device in devices:
        cluster = compute_distances(device, adjacency).keys()
        expected.append(
            (
                *device[::-1],
                *min(cluster)[::-1],
                len(cluster),
                len(cluster & fraud_devices),
            )
        )
    assert_rows(device_identity_clusters(spark, data_dir), expected)


def test_hops_to_fraud_finds_nearest_flagged_device_and_breaks_ties_by_lowest_id(
    spark, data_dir
):
    adjacency = build_adjacency(members(data_dir, "inapp_events", "imei").values())
    fraud_devices = flagged(data_dir)
    expected = []
    for device in adjacency.keys() - fraud_devices:
        reachable = [
            (hops, node)
            for node, hops in compute_distances(device, adjacency).items()
            if node in fraud_devices
        ]
        if reachable:
            hops, nearest = min(reachable)
            expected.append((*device[::-1], hops, *nearest[::-1]))
    assert expected
    assert_rows(hops_to_fraud(spark, data_dir), expected)


def test_site_risk_propagates_through_shared_devices(spark, data_dir):
    sites = members(data_dir, "inapp_events", "site_id")
    fraud_devices = flagged(data_dir)
    sites_by_device = defaultdict(list)
    for site, devices in sites.items():
        for device in devices:
            sites_by_device[device].append(site)
    risk = base_risk = {
        site: len(devices & fraud_devices) / len(devices)
        for site, devices in sites.items()
    }
    for _ in range(10):
        device_risk = {
            device: fmean(map(risk.get, device_sites))
            for device, device_sites in sites_by_device.items()
        }
        risk = {
            site: 0.15 * base_risk[site]
            + 0.85 * fmean(map(device_risk.get, sites[site]))
            for site in sites
        }
    assert_rows(
        site_risk_propagation(spark, data_dir),
        [(s, len(sites[s]), base_risk[s], risk[s]) for s in sites],
    )


def test_expand_frontier_prunes_traversed_links(spark):
    links = spark.range(4).selectExpr(
        "explode(array(id, id + 1)) AS node", "id AS group"
    )
    frontier = spark.range(1).selectExpr("id AS node", "id AS source")
    hop_results = []
    with StagingArea(spark) as staging:
        for _ in range(4):
            links, frontier = expand_frontier(links, staging.save(frontier), staging)
            hop_results.append((links.count(), rows(frontier, "node")))
    assert hop_results == [(6, [(1,)]), (4, [(2,)]), (2, [(3,)]), (0, [(4,)])]


def test_connected_components_converges_in_few_iterations_on_long_chain(spark):
    with StagingArea(spark) as staging:
        components = connected_components(
            spark.range(2000).selectExpr("id AS a", "id + 1 AS b"), staging
        )
        assert rows(components.groupBy("leader").count(), "count") == [(2001,)]
        assert len(FileSystemClient(spark).glob(f"{staging.folder}/*")) < 40
