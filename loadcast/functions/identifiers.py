"""Expressions for parsing and encoding YARN host, container and application identifiers."""

from __future__ import annotations

# YARN prefixes for host tags, application ids and container metric sources.
HOST_PREFIX = "Hostname="
APPLICATION_PREFIX = "application_"
CONTAINER_PREFIX = "ContainerResource_container_e"

# Captures a container id's cluster timestamp and sequence number. The epoch segment is optional.
CONTAINER_APP_ID_PATTERN = "container_(?:e[0-9]+_)?([0-9]+_[0-9]+)_"


def extract_host(hostname: str) -> str:
    """Extract the host from a `Hostname=<host>` tag."""
    return f"replace({hostname}, '{HOST_PREFIX}')"


def extract_application_id(container_id: str) -> str:
    """Extract the application id from a container id, or null if the pattern does not match."""
    matches = f"regexp_extract_all({container_id}, '{CONTAINER_APP_ID_PATTERN}', 1)"
    return f"concat('{APPLICATION_PREFIX}', get({matches}, 0))"


def encode_application_id(app_id: str) -> str:
    """Encode an application id's digits as an exact decimal, or null if it is malformed."""
    return _parse_numeric_id(app_id, APPLICATION_PREFIX)


def container_number(container_id: str) -> str:
    """Encode a container id's digits as an exact decimal, or null if it is malformed."""
    return _parse_numeric_id(container_id, CONTAINER_PREFIX)


def decode_application_id(encoded_id: str, sequence_digits: int = 4) -> str:
    """Invert `encode_application_id` for ids whose sequence number has `sequence_digits` digits."""
    digits = f"CAST({encoded_id} AS STRING)"
    cluster_ts = f"left({digits}, length({digits}) - {sequence_digits})"
    app_id = f"concat('{APPLICATION_PREFIX}', {cluster_ts}, '_', right({digits}, {sequence_digits}))"
    return f"if(length({digits}) >= {sequence_digits}, {app_id}, NULL)"


def _parse_numeric_id(identifier: str, prefix: str) -> str:
    # Use DECIMAL because ids can have 17 or more digits, where adjacent ids collide as doubles.
    digits = f"replace(replace({identifier}, '{prefix}'), '_')"
    return rf"CAST(if({digits} RLIKE r'\A[0-9]{{1,38}}\z', {digits}, NULL) AS DECIMAL(38, 0))"
