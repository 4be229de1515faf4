"""Trust over links against a dense PageRank in numpy."""

from __future__ import annotations

import numpy as np

from cifload.llm import link_trust


def exact_scores(links, seeds, damping=0.85):
    """The scores (trust, distrust) per host that endless spreading leads to."""
    hosts = sorted({h for link in links for h in link} | set(seeds))
    at = {h: i for i, h in enumerate(hosts)}
    out = []
    for way in (0, 1):
        step = np.zeros((len(hosts), len(hosts)))
        for link in set(links):
            source, target = link if way == 0 else link[::-1]
            step[at[target], at[source]] = 1
        step /= np.maximum(step.sum(axis=0), 1)
        start = np.array([seeds.get(h, (0, 0))[way] for h in hosts], float)
        out.append(np.linalg.solve(np.eye(len(hosts)) - damping * step, (1 - damping) * start))
    return {h: (out[0][i], out[1][i]) for h, i in at.items()}


def test_spread_reaches_the_settled_scores(spark):
    rng = np.random.default_rng(5)
    links = sorted({(f"h{a}", f"h{b}") for a, b in rng.integers(0, 25, (60, 2)) if a != b})
    links += [(f"far{i}", f"far{i + 1}") for i in range(12)]  # a chain longer than the steps of one job
    seeds = {"h1": (1.0, 0.0), "h2": (0.0, 1.0), "h3": (0.5, 0.5), "far0": (1.0, 0.0), "far12": (0.0, 1.0)}
    want = {h: s for h, s in exact_scores(links, seeds).items() if max(s) > 0}
    got = link_trust.spread(spark.createDataFrame(links, "source string, target string"),
                            spark.createDataFrame([(h, *s) for h, s in seeds.items()], "host string, trust double, distrust double")).collect()
    assert {r.host for r in got} == set(want)
    for r in got:
        np.testing.assert_allclose((r.trust, r.distrust), want[r.host], rtol=2e-4)


def test_hosts_without_links_change_no_verdict(spark):
    page = lambda i, host, path, *links: (i, f"http://{host}{path}", "".join(f"<a href='http://{h}/'>l</a>" for h in links))
    # h3 lies three links from a blocked host; "between" links to an allowed and a blocked one alike.
    few = [page(0, "bad.com", "/de/"), page(1, "h1.net", "/", "bad.com"), page(2, "h2.net", "/", "h1.net"), page(3, "h3.net", "/", "h2.net"),
           page(4, "good.org", "/", "fine.net"), page(5, "fine.net", "/"), page(6, "between.net", "/", "bad.com"), page(7, "good.org", "/", "between.net")]
    many = [page(100 + i, f"x{i}.{'org' if i % 2 else 'com'}", "/" if i % 2 else "/de/") for i in range(500)]
    verdicts = []
    for rows in (few, few + many):
        found = link_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).where("page_id < 100")
        verdicts.append({r.page_id: r.verdict for r in found.collect()})
    assert verdicts[0] == verdicts[1]
    assert [verdicts[0][i] for i in range(6)] == ["block", "block", "block", "block", "allow", "allow"]
