"""What sources contribute to purchases, against paths walked one by one and equations solved directly."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from webtrail.plans import contribution
from webtrail.plans.attribution import all_purchases
from webtrail.plans.clients import ga4_channel_attribution
from webtrail.sources.exports import ga4_daily, ga4_traffic

SESSIONS = "user_pseudo_id string, param_ga_session_id string, first_timestamp long, source string"
PURCHASES = "user_pseudo_id string, event_timestamp long"
DAY = 86_400_000_000


def expected(sessions, purchases):
    """{source: (sessions, removal effect, purchases)}: removes each source in turn and solves for the rest."""
    clients = defaultdict(list)
    for user, session, at, source in sessions:
        if source is not None:
            clients[user].append((at, 0, session.encode(), source))
    for user, at in purchases:
        if user is not None:
            clients[user].append((at, 1, b"", None))
    steps = Counter()
    for client in clients.values():
        last = "start"
        for _, bought, _, source in sorted(client, key=lambda step: step[:3]):
            if not bought:
                steps[last, (source,)] += 1
                last = (source,)
            elif last != "start":
                steps[last, "purchase"] += 1
                last = "start"
        if last != "start":
            steps[last, "none"] += 1
    places = sorted({a for a, _ in steps}, key=str)
    total = Counter()
    for (a, _), times in steps.items():
        total[a] += times

    def chance(removed=None):
        onward, buys = np.eye(len(places)), np.zeros(len(places))
        for (a, b), times in steps.items():
            if a != removed and b == "purchase":
                buys[places.index(a)] += times / total[a]
            elif a != removed and b != "none":
                onward[places.index(a), places.index(b)] -= times / total[a]
        return np.linalg.solve(onward, buys)[places.index("start")] if places else 0.0

    whole, paths = chance(), sum(times for (_, b), times in steps.items() if b == "purchase")
    effects = {place: 1 - chance(place) / whole if whole else None for place in places if place != "start"}
    return {place[0]: (total[place], effect, effect and paths * effect / sum(effects.values())) for place, effect in effects.items()}


def check(result, want):
    got = {row.source: row for row in result.collect()}
    assert got.keys() == want.keys()
    for source, (sessions, effect, purchases) in want.items():
        assert got[source].sessions == sessions
        if effect is None:
            assert got[source].removal_effect is None and got[source].purchases is None
        else:
            assert got[source].removal_effect == pytest.approx(effect, abs=1e-11)
            assert got[source].purchases == pytest.approx(purchases, abs=1e-8)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_contributions_equal_removal_of_each_source(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    sessions = ga4_channel_attribution(ga4_traffic(spark, folder)).select("user_pseudo_id", "param_ga_session_id", "first_timestamp", "source")
    purchases = all_purchases(ga4_daily(spark, folder)).select("user_pseudo_id", "event_timestamp")
    check(contribution.ga4_channel_contribution_job(spark, folder), expected(sessions.collect(), purchases.collect()))


def test_paths_of_few_clients(spark):
    sessions = [
        # Two sources at one time, a purchase at the time of a session, and a purchase right after another.
        ("u1", "9", 5, "mail"),
        ("u1", "10", 5, "ads"),
        ("u1", "11", DAY + 7, "purchase"),
        ("u1", "12", 3 * DAY, "ads"),
        ("u2", "1", 1, "none"),
        ("u2", "2", 2, None),
        ("u3", "1", 1, ""),
        ("u3", "2", 2 * DAY, ""),
        ("u3", "3", 3 * DAY, "mail"),
    ]
    purchases = [("u1", DAY + 7), ("u1", DAY + 8), ("u3", 9 * DAY), ("u4", 1), (None, 4), ("u2", 0)]
    steps = contribution.path_steps(spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame(purchases, PURCHASES))
    assert {tuple(row)[:3]: row.times for row in steps.collect()} == {
        (None, "ads", False): 2,
        (None, "none", False): 1,
        (None, "", False): 1,
        ("ads", "mail", False): 1,
        ("ads", None, False): 1,
        ("mail", "purchase", False): 1,
        ("mail", None, True): 1,
        ("purchase", None, True): 1,
        ("none", None, False): 1,
        ("", "", False): 1,
        ("", "mail", False): 1,
    }
    check(contribution.source_contribution(spark, steps), expected(sessions, purchases))


@pytest.mark.parametrize("sessions", [[], [("u1", "1", 1, "mail"), ("u1", "2", 2, "ads")]])
def test_without_purchases_nothing_is_shared_out(spark, sessions):
    steps = contribution.path_steps(spark.createDataFrame(sessions, SESSIONS), spark.createDataFrame([], PURCHASES))
    check(contribution.source_contribution(spark, steps), expected(sessions, []))
