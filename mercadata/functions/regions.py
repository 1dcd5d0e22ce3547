"""Brazilian states grouped into the five official regions."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# State codes of each region.
REGIONS = {
    "Norte": ["AM", "RR", "AP", "PA", "TO", "RO", "AC"],
    "Nordeste": ["MA", "PI", "CE", "RN", "PE", "PB", "SE", "AL", "BA"],
    "Centro-Oeste": ["MT", "MS", "GO", "DF"],
    "Sudeste": ["SP", "RJ", "ES", "MG"],
    "Sul": ["PR", "RS", "SC"],
}
OTHER_REGION = "Outros"

STATE_TO_REGION = {state: region for region, states in REGIONS.items() for state in states}


def state_region(state: Column | str, other: str = OTHER_REGION) -> Column:
    """Region of an exact upper-case state code; anything else, NULL included, gives ``other``."""
    c = F.col(state) if isinstance(state, str) else state
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_TO_REGION.items())])
    return F.coalesce(F.try_element_at(lookup, c), F.lit(other))
