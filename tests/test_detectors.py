"""Signals and verdicts per message are those of its earliest delivery, and only they are shuffled."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from baitscan.functions.text import classifier_text
from baitscan.operators import classifier
from baitscan.plans import detectors, inbound, labeled


@pytest.mark.parametrize("job", ["urgency_signals", "authority_signals", "claimed_identity", "requested_action"])
def test_signal_jobs_equal_the_intents_and_shuffle_no_bodies(spark, odd, job):
    found = getattr(inbound, job)(spark, odd)
    assert {r.mail_id: r[job] for r in found.collect()} == {
        r.mail_id: r.intent[job] for r in inbound.heuristic_intent(spark, odd).collect()}
    plan = found._jdf.queryExecution().executedPlan().toString()
    before_shuffle = re.search(r"partial_min_by\((.*?)ingested_at#\d+\)", plan, re.DOTALL)
    assert before_shuffle and "body" not in before_shuffle[1]


def test_verdicts_equal_those_of_the_distinct_messages(spark, odd):
    model, _, _ = labeled.fitted(spark, odd)
    messages = inbound.scored(spark, odd, ["mail_id", "subject", "body_text", "risk_level"])
    texts = messages.select("mail_id", "risk_level", classifier_text("subject", "body_text").alias("text"))
    expected = classifier.predict(model, texts).collect()
    got = {r.mail_id: (r.probability, r.predicted) for r in detectors.classify_inbound_mail(spark, odd).collect()}
    assert got == {r.mail_id: (r.probability, r.predicted) for r in expected}
    agreement = {(r.risk_level, r.predicted): r.n_messages for r in detectors.detector_agreement_inbound(spark, odd).collect()}
    assert agreement == Counter((r.risk_level, r.predicted) for r in expected)
