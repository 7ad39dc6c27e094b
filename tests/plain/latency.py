"""Reference implementations of the latency jobs: round-trip times by message size, switch and host."""

from itertools import pairwise
from statistics import fmean, linear_regression, median

from tests.plain import all_finite, group_rows

_GROUP = "probe_id pair_no size_bytes"


def _get_valid_samples(tables, trials=range(1, 10)):
    return [
        sample
        for sample in tables.rtt_samples
        if sample.trial in trials and all_finite(sample.seconds) and sample.seconds > 0
    ]


def _get_durations(samples):
    return [sample.seconds for sample in samples]


def _group_samples_by_link(tables):
    """Group valid small-message samples by sorted host pair, skipping those with a null host."""
    samples = (
        sample
        for sample in _get_valid_samples(tables)
        if sample.size_bytes <= 1024 and None not in (sample.host_a, sample.host_b)
    )
    return group_rows(
        samples, lambda sample: tuple(sorted([sample.host_a, sample.host_b]))
    )


def warmup_overhead(tables):
    means = {
        key: fmean(_get_durations(samples))
        for key, samples in group_rows(_get_valid_samples(tables), _GROUP).items()
    }
    for size, warmups in group_rows(
        (sample for sample in _get_valid_samples(tables, [0]) if sample[:3] in means),
        "size_bytes",
    ).items():
        pairs = [(sample.seconds, means[sample[:3]]) for sample in warmups]
        yield size, len(pairs), fmean(a - b for a, b in pairs), median(
            a / b for a, b in pairs
        )


def latency_odd_sizes(tables):
    for pair, samples in group_rows(
        _get_valid_samples(tables), "probe_id pair_no"
    ).items():
        curve = sorted(
            (size, fmean(_get_durations(group)))
            for size, group in group_rows(samples, "size_bytes").items()
        )
        for point, next_point in pairwise(curve):
            if round(ratio := point[1] / next_point[1], 9) > 1.5:
                yield *pair, *point, *next_point, ratio


def latency_spikes(tables):
    for key, samples in group_rows(_get_valid_samples(tables), _GROUP).items():
        median_rtt = median(_get_durations(samples))
        for sample in samples:
            if round(sample.seconds / median_rtt, 9) > 3:
                yield *key, sample.trial, sample.seconds, median_rtt, sample.seconds / median_rtt


def latency_bandwidth_fit(tables):
    for pair, samples in group_rows(
        _get_valid_samples(tables), "probe_id pair_no"
    ).items():
        sizes, times = [sample.size_bytes for sample in samples], _get_durations(
            samples
        )
        if len(set(sizes)) > 1 and len(set(times)) == 1:
            yield *pair, len(samples), times[0], 0.0, None, None
        elif len(set(sizes)) > 1:
            (slope, intercept), mean = linear_regression(sizes, times), fmean(times)
            ss_residual = sum(
                (time - intercept - slope * size) ** 2
                for size, time in zip(sizes, times)
            )
            r2 = 1 - ss_residual / sum((time - mean) ** 2 for time in times)
            yield *pair, len(samples), intercept, slope, (
                2 / slope if slope > 0 else None
            ), r2


def switch_latency(tables):
    switches = {
        host: switch for host, switch in tables.cluster_hosts if switch is not None
    }
    matched = (
        sample
        for sample in _get_valid_samples(tables)
        if sample.host_a in switches and sample.host_b in switches
    )
    routes = group_rows(
        matched,
        lambda sample: (
            *sorted([switches[sample.host_a], switches[sample.host_b]]),
            sample.size_bytes,
        ),
    )
    for (a, b, size), samples in routes.items():
        yield a, b, size, a == b, len(samples), fmean(_get_durations(samples)), median(
            _get_durations(samples)
        )


def slow_hosts(tables):
    samples = _get_valid_samples(tables)
    medians = {
        size: median(_get_durations(group))
        for size, group in group_rows(samples, "size_bytes").items()
    }
    by_host = group_rows(
        ((host, sample) for sample in samples for host in {*sample[4:6]} - {None}),
        lambda entry: entry[0],
    )
    slowdowns = {
        host: fmean(sample.seconds / medians[sample.size_bytes] for _, sample in group)
        for host, group in by_host.items()
    }
    for host, group in by_host.items():
        peers = {peer for _, sample in group for peer in sample[4:6]} - {None, host}
        rank = 1 + sum(
            round(other, 6) > round(slowdowns[host], 6) for other in slowdowns.values()
        )
        yield host, len(group), len(peers), slowdowns[host], rank


def latency_drift(tables):
    for link, samples in _group_samples_by_link(tables).items():
        by_probe = group_rows(samples, "probe_id").items()
        probes = sorted(
            (
                min(sample.sent_at for sample in group),
                probe,
                fmean(_get_durations(group)),
            )
            for probe, group in by_probe
        )
        for idx, (start, probe, mean) in enumerate(probes):
            prev_means = [
                prev_mean for _, _, prev_mean in probes[max(idx - 5, 0) : idx]
            ]
            baseline_and_ratio = (
                (fmean(prev_means), mean / fmean(prev_means))
                if prev_means
                else (None, None)
            )
            yield *link, probe, start, mean, len(prev_means), *baseline_and_ratio


def switch_groups(tables):
    links = _group_samples_by_link(tables)
    components = {host: {host} for link in links for host in link}
    for (a, b), samples in links.items():
        if 2 * sum(time < 0.00006 for time in _get_durations(samples)) > len(samples):
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return [
        (host, min(component), len(component)) for host, component in components.items()
    ]
