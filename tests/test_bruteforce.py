"""Jobs checked against plain-Python versions over the small and the odd tables."""

import glob
import json
import re
from collections import Counter
from datetime import datetime

import pandas as pd
import pytest
import regex

from casepulse.plans import case_reports, ingest_jobs, monitoring_jobs

SCALES = ["sf0.001", "odd"]
FORMATS = ["%Y-%m-%dT%H:%M:%S.%fZ", "%Y-%m-%dT%H:%M:%SZ", "%Y-%m-%dT%H:%M:%S.%f+00:00",
           "%Y-%m-%dT%H:%M:%S+00:00", "%Y-%m-%d %H:%M:%S", "%Y-%m-%d %H:%M:%S.%f"]
ID_FIELD = {"support.interactions.v1": "interaction_id", "support.surveys.v1": "survey_id"}


def to_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"\s*[+-]?\d+\s*", v):
        return int(v.strip())
    return None


def to_ts(v):
    if not isinstance(v, str):
        return None
    for f in FORMATS:
        try:
            return datetime.strptime(v.strip(), f)
        except ValueError:
            pass
    return None


def decode(topic, value):
    if value is None:
        return ("null_value", None, None, None, None)
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except (ValueError, UnicodeDecodeError):
        return ("bad_json", None, None, None, None)
    if not isinstance(obj, dict):
        return ("bad_json", None, None, None, None)
    id_field = ID_FIELD.get(topic)
    raw = [obj.get(id_field) if id_field else None, obj.get("case_id"), obj.get("int_date")]
    typed = [to_int(raw[0]), to_int(raw[1]), to_ts(raw[2])]
    score_raw = obj.get("nps_score") if topic == "support.surveys.v1" else None
    score = to_int(score_raw)
    if any(v is None for v in raw):
        reason = "missing_field"
    elif any(v is None for v in typed) or (score_raw is not None and score is None):
        reason = "bad_type"
    else:
        reason = None
    return (reason, typed[0], typed[1], typed[2], score)


@pytest.mark.parametrize("scale", SCALES)
def test_decode_matches_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {(r["topic"], r["partition"], r["offset"]):
           (r["reject_reason"], r["record_id"], r["case_id"], r["int_date"], r["nps_score"])
           for r in ingest_jobs.decode_topic_records(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/topic_records.parquet")
    exp = {(r.topic, r.partition, r.offset): decode(r.topic, r.value) for r in pdf.itertuples()}
    assert len(got) == len(pdf)
    assert got == exp


@pytest.mark.parametrize("scale", SCALES)
def test_comment_terms_match_python(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {(r["class"], r["term"]): (r["surveys"], r["occurrences"])
           for r in case_reports.survey_comment_terms(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/surveys.parquet").drop_duplicates("survey_id")
    surveys, occ = Counter(), Counter()
    for r in pdf.itertuples():
        if r.comment is None or pd.isna(r.nps_score) or not 0 <= r.nps_score <= 10:
            continue
        cls = "promoter" if r.nps_score >= 9 else "passive" if r.nps_score >= 7 else "detractor"
        terms = regex.findall(r"\p{L}+", r.comment.lower())
        for t in set(terms):
            surveys[(cls, t)] += 1
        for t in terms:
            occ[(cls, t)] += 1
    assert got == {k: (surveys[k], occ[k]) for k in surveys}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_cases_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["month"]: r["cases_approx"] for r in case_reports.approx_distinct_cases_per_month(spark, tables).collect()}
    pdf = pd.read_parquet(f"{tables}/interactions.parquet").dropna(subset=["case_id", "int_date"])
    exact = pdf.groupby(pdf.int_date.dt.tz_convert("UTC").dt.strftime("%Y-%m")).case_id.nunique()
    assert {m.strftime("%Y-%m") for m in got} == set(exact.index)
    for m, v in got.items():
        assert abs(v - exact[m.strftime("%Y-%m")]) <= 0.05 * exact[m.strftime("%Y-%m")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_rank_rule(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    rows = monitoring_jobs.approx_metric_percentiles_daily(spark, tables).collect()
    pdf = pd.read_parquet(f"{tables}/metric_samples.parquet")
    pdf = pdf[(pdf.metric == "cpu_usage") & pdf.value.notna()]
    pdf = pdf.assign(day=pdf.ts.dt.tz_convert("UTC").dt.date, v=pdf.value.astype(float))
    groups = {k: g.v.values for k, g in pdf.groupby(["namespace", "instance_id", "day"])}
    assert len(rows) == len(groups)
    for r in rows:
        vals = groups[(r["namespace"], r["instance_id"], r["day"])]
        assert r["samples"] == len(vals)
        for p, v in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            assert (vals < v).mean() <= p + 0.01 and (vals <= v).mean() >= p - 0.01




@pytest.mark.parametrize("scale", SCALES)
def test_upsert_matches_python(spark, data_root, scale, scratch):
    tables = f"{data_root}/{scale}"
    got = {r["interaction_id"]: (r["case_id"], r["interaction_type"], r["ingested_at"])
           for r in ingest_jobs.upsert_interactions(spark, tables, f"{scratch}/t").collect()}
    best = {}
    base = pd.read_parquet(f"{tables}/interactions.parquet")
    for r in base.itertuples():
        cand = (r.case_id, r.interaction_type, r.ingested_at.tz_convert("UTC").tz_localize(None).to_pydatetime())
        if r.interaction_id not in best or cand[2] > best[r.interaction_id][2]:
            best[r.interaction_id] = cand
    recs = pd.read_parquet(f"{tables}/topic_records.parquet")
    for r in recs[recs.topic == "support.interactions.v1"].itertuples():
        reason, rid, case, _, _ = decode(r.topic, r.value)
        if reason is None:
            itype = json.loads(bytes(r.value).decode("utf-8")).get("interaction_type")
            cand = (case, itype, r.timestamp.tz_convert("UTC").tz_localize(None).to_pydatetime())
            if rid not in best or cand[2] > best[rid][2]:
                best[rid] = cand
    norm = {k: (None if pd.isna(v[0]) else int(v[0]), v[1], v[2]) for k, v in best.items()}
    assert got == norm


@pytest.mark.parametrize("scale", SCALES)
def test_stage_failure_alerts_match_python(spark, data_root, scale, scratch):
    from casepulse.plans import monitoring_jobs as mj
    tables = f"{data_root}/{scale}"
    got = {(r["run_date"], r["pipeline"], r["stage"]): (r["attempts"], r["error_message"])
           for r in mj.stage_failure_alerts(spark, tables, f"{scratch}/alerts").collect()}
    runs = pd.read_parquet(f"{tables}/task_runs.parquet")
    exp = {}
    for key, g in runs.groupby(["run_date", "pipeline", "stage"], dropna=False):
        final = g.attempt.max()
        at_final = g[g.attempt == final]
        failed = at_final[at_final.state.fillna("").str.strip().str.lower() == "failed"]
        if final > 1 and len(failed):
            exp[key] = (int(final), set(failed.error_message.where(failed.error_message.notna(), None)))
    assert set(got) == set(exp)
    for key, (attempts, message) in got.items():
        assert attempts == exp[key][0] and message in exp[key][1]
