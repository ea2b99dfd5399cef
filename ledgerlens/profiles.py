"""Per-system account mask profiles and report constants.

A profile holds the balance-account lists that select and flag postings for one
source system. Lists compare the first five characters of an account
(correspondent lists the first three); a null account is in no list.
"""

from __future__ import annotations

from dataclasses import dataclass

REPORT_CODE = "sheet_302"
INCLUDE = "INCLUDE"

# Transit-account template: '47423', any 8 characters, '55', nothing after (LIKE syntax).
TEMPLATE = "47423________55"
# The same template read as a prefix, so full-length 20-character accounts match too.
TEMPLATE_PREFIX = "47423________55%"


@dataclass(frozen=True)
class MaskProfile:
    """Account lists of one source system."""

    system: str
    main: tuple[str, ...]
    linked: tuple[str, ...]
    corresp: tuple[str, ...] = ()
    template: str = TEMPLATE

    def lists_overlap(self) -> bool:
        return bool(set(self.main) & set(self.linked))


# System 6000 (EKP): main accounts 91704, 91803; linked accounts 45918, 47425, 60324.
EKP = MaskProfile(
    system="6000",
    main=("91704", "91803"),
    linked=("45918", "47425", "60324"),
)

# System 9000 (EKS): main accounts 91703, 91704, 91803; linked 32505, 45918, 45818,
# 47425, 60324; correspondent account prefixes 445 through 457.
EKS = MaskProfile(
    system="9000",
    main=("91703", "91704", "91803"),
    linked=("32505", "45918", "45818", "47425", "60324"),
    corresp=tuple(str(p) for p in range(445, 458)),
)

PROFILES = {EKP.system: EKP, EKS.system: EKS}

# Which postings table each system's extract is stored in.
POSTINGS_TABLE = {EKP.system: "ekp_postings", EKS.system: "eks_postings"}


def profile_for(system: object) -> MaskProfile:
    """The profile of a known system code; any other value is rejected."""
    if not isinstance(system, str) or system not in PROFILES:
        raise ValueError(f"unknown source system code: {system!r}; expected one of {sorted(PROFILES)}")
    return PROFILES[system]
