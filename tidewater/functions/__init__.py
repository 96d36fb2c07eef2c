"""Column-level helpers: JSON value typing, missing-value tests, verdict parsing."""

from tidewater.functions.values import (
    ISSUE_TAG,
    VERDICT_PATTERN,
    alert_flag,
    fits_type,
    html_escape,
    is_missing,
    json_kind,
    typed_value,
    verdict_flag,
)
