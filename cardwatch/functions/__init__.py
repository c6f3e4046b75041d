"""Column expressions shared by batch and streaming jobs."""

from cardwatch.functions.cards import holds_pan, mask_card, mask_card_bin
from cardwatch.functions.money import cents, from_cents, percent_half_up, round2
from cardwatch.functions.scoring import (
    amount_bucket,
    decision_status,
    is_international,
    risk_level,
    risk_score,
)
from cardwatch.functions.text import matched_terms, tokens
from cardwatch.functions.times import (
    bucket_start,
    from_millis,
    millis,
    parse_iso,
    utc_date,
    utc_date_of_millis,
    utc_hour,
    written_hour,
)

__all__ = [
    "amount_bucket", "bucket_start", "cents", "decision_status", "from_cents", "from_millis",
     "holds_pan", "is_international", "mask_card", "mask_card_bin",
    "matched_terms", "millis", "parse_iso", "percent_half_up", "risk_level", "risk_score",
    "round2", "tokens", "utc_date", "utc_date_of_millis", "utc_hour", "written_hour",
]
