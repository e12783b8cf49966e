"""Spread of posts, campaign letters and word timelines, against plain Python over the same tables."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pytest
import regex

from lexigroup.functions.text import STATS_TOKEN
from lexigroup.operators import campaigns, spread
from lexigroup.plans import discourse, posts
from lexigroup.sources.tables import read_table


def tokens(text):
    return [w.lower() for w in regex.findall(STATS_TOKEN, (text or "").replace("’", "'"))]


def expected_reach(matched):
    found = defaultdict(list)
    for r in matched:
        if r["repost_of"] is not None:
            found[r["repost_of"]].append((r["ts"], r["user_id"]))
    known = {r["post_id"] for r in matched}
    for post, reposts in found.items():
        times = sorted(t for t, _ in reposts)
        users = Counter(u for _, u in reposts)
        half = times[math.ceil(len(times) / 2) - 1] - times[0]
        yield post, (post in known, len(times), len(users), times[0], pytest.approx(half.total_seconds() / 3600), pytest.approx(100 * max(users.values()) / len(times)))


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_reach_of_reposted_posts(spark, root, request):
    root = request.getfixturevalue(root)
    rows = posts.repost_reach(spark, root).collect()
    assert {r["post_id"]: tuple(r[1:]) for r in rows} == dict(expected_reach(posts.match_posts(spark, root).collect()))
    assert sum(r["n_reposts"] for r in rows) == posts.post_counts(spark, root).where("grain = 'all'").first()["num_rt"]


def test_half_of_the_reposts(spark):
    """Made-up reposts: several in one hour and at one time, over days, and a single one."""
    start = dt.datetime(2020, 5, 1, 9, 59)
    minutes = {1: [0, 0, 0, 1, 2], 2: [0, 1, 1, 30, 31, 5000], 3: [7], 4: [0, 9000]}
    rows = [(100 * post + i, i % 2, start + dt.timedelta(minutes=m), post) for post, times in minutes.items() for i, m in enumerate(times)]
    matched = spark.createDataFrame(rows + [(1, 5, start, None)], "post_id long, user_id long, ts timestamp, repost_of long")
    got = {r["post_id"]: tuple(r[1:]) for r in spread.repost_reach(matched).collect()}
    assert got == dict(expected_reach(matched.collect()))


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_words_that_drive_volume(spark, root, request):
    root = request.getfixturevalue(root)
    months, used, reposts = Counter(), defaultdict(Counter), defaultdict(Counter)
    for r in posts.match_posts(spark, root).collect():
        month = r["local_date"].replace(day=1)
        months[month] += 1
        used[month].update({w.lower() for w in regex.findall(STATS_TOKEN, r["text"]) if len(w) >= 2})
        if r["repost_of"] is not None:
            reposts[month][r["repost_of"]] += 1
    everywhere = sum(used.values(), Counter())
    kept = {w for w, n in everywhere.items() if n >= 10}
    total = sum(everywhere[w] for w in kept)
    got = defaultdict(list)
    for r in posts.volume_drivers(spark, root).orderBy("month", "rank").collect():
        got[r["month"]].append(r)
    for month, n_posts in months.items():
        size, scores = sum(used[month][w] for w in kept), {}
        for w in kept:
            a, b = used[month][w], everywhere[w] - used[month][w]
            c, d = size - a, total - size - b
            det, margins = a * d - b * c, (a + b, c + d, a + c, b + d)
            least = min(x * y for x in margins[:2] for y in margins[2:]) / total
            if det > 0 and min(margins) > 0:
                cut = total / 2 if least < 5 and det >= total / 2 else 0
                scores[w] = total * (det - cut) ** 2 / math.prod(margins)
        best = sorted((w for w in scores if scores[w] > 0), key=lambda w: (-scores[w], w))[:10]
        rows = got[month]
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert [r["chi2"] for r in rows] == pytest.approx([scores[w] for w in best])
        top = min(reposts[month], key=lambda p: (-reposts[month][p], p), default=None)
        for r in rows:
            n = used[month][r["word"]]
            assert r["chi2"] == pytest.approx(scores[r["word"]])
            assert (r["n_tweets"], r["n_posts"], r["top_post"], r["n_reposts"]) == (n, n_posts, top, reposts[month][top])
            assert r["pct"] == pytest.approx(100 * n / n_posts)


def expected_letters(files, min_words=8, min_files=5):
    lines = {r["file_id"]: [" ".join(tokens(line)) for line in re.split(r"\r\n|\n|\r", r["content"] or "")] for r in files}
    used = Counter(p for found in lines.values() for p in {p for p in found if len(p.split()) >= min_words})
    for file, found in lines.items():
        size = lambda passages: sum(len(p.split()) for p in passages)
        shared = [p for p in found if used[p] >= min_files]
        best = min(shared, key=lambda p: (-used[p], p.encode()), default=None)
        share = pytest.approx(100 * size(shared) / size(found)) if size(found) else None
        yield file, (size(found), size(shared), share, best, used[best])


@pytest.mark.parametrize("root", ["data_root", "odd_root"])
def test_campaign_letters(spark, root, request):
    root = request.getfixturevalue(root)
    got = {r["file_id"]: tuple(r[3:]) for r in discourse.campaign_letters(spark, root).collect()}
    assert got == dict(expected_letters(read_table(spark, root, "submission_files").collect()))
    assert any(r[4] for r in got.values())


def test_passages_are_compared_by_their_words(spark):
    """Made-up letters."""
    letter = "We can’t accept a plan that is unfair."
    texts = [letter, letter.upper() + "\r\nYours", f"Dear all,\r{letter}\n{letter}", letter.replace(" ", "   ").replace("’", "'"), "- " + letter + "!", "A plan that is unfair we can't accept.", "", None]
    files = spark.createDataFrame([(i, "x", str(i), t) for i, t in enumerate(texts)], "file_id long, collection string, submission_id string, content string")
    got = {r["file_id"]: tuple(r[3:]) for r in campaigns.campaign_letters(files).collect()}
    assert got == dict(expected_letters(files.collect()))
    assert got[2][1] == 16 and got[5][1] == 0 and got[7] == (0, 0, None, None, 0)
