"""Monthly team, site and representative reports against plain loops over a small table with NULLs and repeated rows."""

from collections import Counter, defaultdict
from datetime import date

import pytest

from casepulse.plans import case_reports, nps_reports, quality_jobs


def month_of(moment):
    return None if moment is None else date(moment.year, moment.month, 1)


def earlier(month, months):
    at = month.year * 12 + month.month - 1 - months
    return date(at // 12, at % 12 + 1, 1)


class Cases:
    """Each case's interactions, its latest ones and the rows of the representatives who handled those."""

    def __init__(self, spark, folder):
        interactions, representatives, self.surveys = (
            spark.read.parquet(f"{folder}/{name}.parquet").collect() for name in ("interactions", "representatives", "surveys"))
        self.rows = defaultdict(list)
        for row in interactions:
            if row["case_id"] is not None:
                self.rows[row["case_id"]].append(row)
        known = defaultdict(list)
        for row in representatives:
            known[row["representative"]].append(row)
        self.last, self.reached, self.month = {}, {}, {}
        for case, rows in self.rows.items():
            dates = [r["int_date"] for r in rows if r["int_date"] is not None]
            if dates:
                self.last[case] = [r for r in rows if r["int_date"] == max(dates)]
                self.reached[case] = [k for r in self.last[case] if r["representative"] is not None for k in known[r["representative"]]]
                self.month[case] = month_of(max(dates))

    def attributed(self, column):
        """``(survey, value of column)`` for every survey and representative row that it is attributed through."""
        return [(s, k[column]) for s in self.surveys for k in self.reached.get(s["case_id"], ())]

    def by_team(self):
        """Cases of each month of the latest interaction and team."""
        groups = defaultdict(set)
        for case, reached in self.reached.items():
            for row in reached:
                groups[self.month[case], row["team"]].add(case)
        return groups

    def ever(self, case, kind):
        return any(r["interaction_type"] == kind for r in self.rows[case])


def tally(attributed, month=lambda survey: month_of(survey["int_date"])):
    """Promoters, detractors and surveys of each month and value."""
    counts = defaultdict(lambda: [0, 0, 0])
    for survey, value in attributed:
        count, score = counts[month(survey), value], survey["nps_score"]
        count[0] += score in (9, 10)
        count[1] += score is not None and 0 <= score <= 6
        count[2] += 1
    return counts


def nps(promoters, detractors, surveys):
    return 100 * (promoters - detractors) / surveys


def dated(counts):
    return {key: count for key, count in counts.items() if key[0] is not None}


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def cases(spark, folder):
    return Cases(spark, folder)


def check(df, keys, columns, expected):
    """``expected`` has the values of ``columns`` by those of ``keys``; every key comes once."""
    rows = df.collect()
    got = {tuple(r[k] for k in keys): [r[c] for c in columns] for r in rows}
    assert len(rows) == len(got) and got.keys() == expected.keys() and expected
    for key, values in got.items():
        assert values == pytest.approx(list(expected[key]), abs=1e-9), key


COUNTS = ["promoters", "detractors", "surveys", "nps"]


def with_nps(counts):
    return {key: (*count, nps(*count)) for key, count in counts.items()}


def test_by_team_and_month_of_the_last_interaction(spark, folder, cases):
    counts = tally(cases.attributed("team"), lambda survey: cases.month[survey["case_id"]])
    check(nps_reports.nps_by_team_last_interaction_month(spark, folder), ["month", "team"], COUNTS, with_nps(counts))


def test_by_representative(spark, folder, cases):
    counts = tally([(s, r["representative"]) for s in cases.surveys for r in cases.last.get(s["case_id"], ())])
    check(nps_reports.nps_by_representative_month(spark, folder), ["month", "representative"], COUNTS, with_nps(counts))


def test_by_site(spark, folder, cases):
    check(case_reports.nps_by_site_month(spark, folder), ["month", "site"], COUNTS, with_nps(tally(cases.attributed("site"))))


def test_three_months_are_pooled(spark, folder, cases):
    counts = dated(tally(cases.attributed("team")))
    pooled = {(m, t): [sum(c) for c in zip(*(counts.get((earlier(m, k), t), (0, 0, 0)) for k in range(3)))] for m, t in counts}
    check(case_reports.nps_rolling_3_month_by_team(spark, folder), ["month", "team"], ["surveys_3m", "nps_3m"],
          {key: (c[2], nps(*c)) for key, c in pooled.items()})


def test_change_from_the_month_before(spark, folder, cases):
    value = {key: nps(*count) for key, count in dated(tally(cases.attributed("team"))).items()}
    before = {(m, t): value.get((earlier(m, 1), t)) for m, t in value}
    check(case_reports.nps_month_over_month_change_by_team(spark, folder), ["month", "team"], ["nps", "previous_nps", "change"],
          {key: (v, before[key], None if before[key] is None else v - before[key]) for key, v in value.items()})


def test_equal_teams_share_a_rank(spark, folder, cases):
    counts = dated(tally(cases.attributed("team")))
    value = {key: nps(*count) for key, count in counts.items()}
    check(case_reports.team_nps_rank_monthly(spark, folder), ["month", "team"], ["nps", "surveys", "rank"],
          {key: (v, counts[key][2], 1 + sum(o > v for (m, _), o in value.items() if m == key[0])) for key, v in value.items()})


def test_scorecard(spark, folder, cases):
    surveyed = defaultdict(set)
    for survey, team in cases.attributed("team"):
        surveyed[month_of(survey["int_date"]), team].add(survey["case_id"])
    check(case_reports.team_monthly_scorecard(spark, folder), ["month", "team"], ["surveys", "nps", "cases", "derived_share"],
          {key: (count[2], nps(*count), len(surveyed[key]), sum(cases.ever(c, "rep_derivation") for c in surveyed[key]) / len(surveyed[key]))
           for key, count in dated(tally(cases.attributed("team"))).items()})


def test_ten_representatives_with_most_detractors(spark, folder, cases):
    counts = dated(tally([(s, r["representative"]) for s in cases.surveys for r in cases.last.get(s["case_id"], ()) if r["representative"] is not None]))
    expected = {}
    for month in {m for m, _ in counts}:
        ranked = sorted((-c[1], -c[2], name) for (m, name), c in counts.items() if m == month)[:10]
        expected |= {(month, rank, name): (-low, -n) for rank, (low, n, name) in enumerate(ranked, 1)}
    check(case_reports.top_detractor_representatives(spark, folder), ["month", "rank", "representative"], ["detractors", "surveys"], expected)


def shares(groups, holds):
    return {key: (len(group), (n := sum(map(holds, group))), n / len(group)) for key, group in groups.items() if group}


def test_share_of_cases_with_a_survey(spark, folder, cases):
    surveyed = {s["case_id"] for s in cases.surveys}
    check(case_reports.survey_response_rate_by_team_month(spark, folder), ["month", "team"], ["cases", "surveyed_cases", "response_rate"],
          shares(cases.by_team(), surveyed.__contains__))


def test_share_of_escalated_cases(spark, folder, cases):
    check(case_reports.escalation_rate_by_team_month(spark, folder), ["month", "team"], ["cases", "escalated_cases", "escalation_rate"],
          shares(cases.by_team(), lambda case: cases.ever(case, "escalation")))


def test_share_of_cases_closed_at_first_contact(spark, folder, cases):
    def single(case):
        return not cases.ever(case, "rep_derivation") and len({r["representative"] for r in cases.rows[case]} - {None}) <= 1

    closed = {key: {c for c in group if cases.ever(c, "closure")} for key, group in cases.by_team().items()}
    check(case_reports.first_contact_resolution_by_team_month(spark, folder), ["month", "team"],
          ["closed_cases", "first_contact_cases", "first_contact_rate"], shares(closed, single))


def test_surveys_through_inactive_representatives(spark, folder, cases):
    status = defaultdict(Counter)
    for survey, active in cases.attributed("is_active"):
        status[month_of(survey["int_date"]),][active] += 1
    check(quality_jobs.inactive_representative_attributions(spark, folder), ["month"],
          ["attributed_surveys", "inactive_surveys", "unknown_status_surveys", "inactive_share"],
          {key: (n.total(), n[False], n[None], n[False] / n.total()) for key, n in status.items()})
