"""Business rules of the mart, kept as data so a mart can be built with other lists.

The id lists and labels below are the warehouse's own rules. Ranges are
inclusive and are written out as (first, last) pairs.
"""

from __future__ import annotations


def expand(spans) -> tuple[int, ...]:
    """Flatten ints and inclusive (first, last) ranges into a sorted id tuple."""
    ids: set[int] = set()
    for span in spans:
        if isinstance(span, tuple):
            ids.update(range(span[0], span[1] + 1))
        else:
            ids.add(span)
    return tuple(sorted(ids))


# Brand ids of the hub brands.
HUB_BRAND_IDS = expand([(324, 331), (334, 343), (356, 367), 373, 377])

# Brand ids of the non-hub brands; not the complement of the hub list.
NONHUB_BRAND_IDS = expand(
    [
        (2, 6), 15, 33, 44, 46, 48, 50, 51, 53, 54, 59, 60, (65, 68), 70, 71, 75, 76,
        (81, 84), 103, 170, 183, 293, 295, (297, 307), (309, 311), 346, (349, 355), 368, 369,
    ]
)

# Sales areas by distributor id; the first matching area wins.
AREAS_FULL = (
    ("Jatim", expand([(40, 44)])),
    ("Medan", expand([17, 18, 19, 21, 31])),
    ("Palembang", expand([(22, 26)])),
    ("Botabek", expand([(33, 37)])),
)

# The basic mart knows only three areas: ids 40-44 get no area there.
AREAS_BASIC = AREAS_FULL[1:]

# Distributor group codes by distributor id.
GROUPS_BY_ID = (
    ("SNS", expand([(1, 3)])),
    ("TNS", (7,)),
    ("WP", (10,)),
    ("RKI", (12,)),
    ("INC", (13,)),
    ("MRI", (14,)),
    ("SYB", (27,)),
    ("PRM", (30,)),
    ("GAS", (32,)),
    ("ARTA", (39,)),
)

# Distributor group codes by exact, case-sensitive distributor name.
GROUPS_BY_NAME = (
    ("SNS", ("PT. Sekar Niaga Sampurna", "SNS Makanan Ringan", "SNS Non Makanan")),
    ("TNS", ("PT. Tirta Nala Sejati",)),
    ("WP", ("Warung Pangkal",)),
    ("RKI", ("PT. Rasa Kita Indah",)),
    ("INC", ("PT. Indra Nusa Cemerlang",)),
    ("MRI", ("PT. Mega Ratna Inti",)),
    ("SYB", ("PT. SURYA YASA BAHARI",)),
    ("PRM", ("Pramana Food Internasional",)),
    ("GAS", ("GA SENTOSA",)),
    ("ARTA", ("PT Arga Dwi Tama",)),
)
