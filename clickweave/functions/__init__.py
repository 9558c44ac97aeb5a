"""Reusable column expressions (IPv4 checks, hashes, versions, time arithmetic)."""

from clickweave.functions.columns import (
    CONVERSION_CLICK,
    DEVICE_FIELDS,
    ERROR_EVENT,
    device_id,
    double_text,
    epoch_millis,
    ipv4_to_long,
    is_valid_ipv4,
    length_prefixed_id,
    local_hour,
    mask_ipv4,
    non_empty,
    order_key,
    seconds_between,
    sha256_join,
    utc_day,
    utc_hour,
    utc_hour_label,
    utc_week,
    version_at_least,
)

__all__ = [
    "CONVERSION_CLICK",
    "DEVICE_FIELDS",
    "ERROR_EVENT",
    "device_id",
    "double_text",
    "epoch_millis",
    "ipv4_to_long",
    "is_valid_ipv4",
    "length_prefixed_id",
    "local_hour",
    "mask_ipv4",
    "non_empty",
    "order_key",
    "seconds_between",
    "sha256_join",
    "utc_day",
    "utc_hour",
    "utc_hour_label",
    "utc_week",
    "version_at_least",
]
