"""Documented settings of the register's rules."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Policy:
    """Constants that the register's triggers and checks use.

    fine_multiplier: a fine costs this many times the zone's hourly price.
    deadline_days: days between a fine and its payment deadline.
    session_hours: length of a mobile parking session.
    purge_on_start: a session start deletes every session that has ended.
    min_weight / max_weight: exclusive bounds of a car's weight.
    check_plate_format: reject plates that are not three capitals, a hyphen and three digits.
    """

    fine_multiplier: float = 10.0
    deadline_days: int = 14
    session_hours: int = 3
    purge_on_start: bool = True
    min_weight: int = 0
    max_weight: int = 9999
    check_plate_format: bool = False
    permit_types: tuple[str, ...] = ("residental", "business")
    paid_flags: tuple[str, ...] = ("YES", "NO")
    mobile_label: str = "mobile parking"


DEFAULT_POLICY = Policy()
