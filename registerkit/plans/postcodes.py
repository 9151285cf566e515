"""Impute missing postcodes from neighbouring house numbers on the same street.

The predictors for a house are the other addresses with the same house number, and the nearest
house with a known postcode in each direction on each side of the street. The accuracy of each
predictor type at each distance is estimated from the known postcodes, and the prediction is
chosen by weighted vote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registerkit import model
from registerkit.operators.ordered import with_neighbours
from registerkit.operators.relational import distinct_on, skew_join
from registerkit.plans.register import Register
from registerkit.session import checkpoint

_HOUSE_KEY = ["street_id", "huisnummer"]
_PREDICTOR_KEY = ["across", "distance"]


def get_latest_house_numbers(register: Register) -> DataFrame:
    """Return each existing house number's last-loaded version, if it has a street and number."""
    versions = register.existing(
        model.NUMBERS,
        "gid",
        model.ID,
        "gerelateerdeopenbareruimte AS street_id",
        "huisnummer",
        "postcode",
    )
    latest = distinct_on(versions, [model.ID], ["gid DESC"])
    return latest.filter("street_id IS NOT NULL AND huisnummer IS NOT NULL").drop("gid")


def infer_postcodes(house_numbers: DataFrame) -> DataFrame:
    """Return rows with no ``known_postcode``, adding a ``predicted_postcode`` from their street.

    ``house_numbers`` must also have ``street_id`` and ``huisnummer``. The prediction is null only
    if the street has no known postcode.
    """
    house_numbers = checkpoint(house_numbers)
    neighbour_predictions = checkpoint(_build_neighbour_predictions(house_numbers))
    # Small enough to broadcast: two street sides and at most 33 distance buckets.
    reliability = F.broadcast(
        neighbour_predictions.groupBy(*_PREDICTOR_KEY).agg(
            F.expr("(sum(hits) + 1) / (sum(trials) + 2) AS reliability")
        )
    )
    best_predictions = (
        neighbour_predictions.filter("wanted")
        .join(reliability, _PREDICTOR_KEY)
        .groupBy(*_HOUSE_KEY, "proposal")
        .agg(F.expr("round(sum(-ln(1 - reliability)), 9) AS evidence"))
        .groupBy(*_HOUSE_KEY)
        .agg(F.expr("max(struct(evidence, proposal)).proposal AS predicted_postcode"))
    )
    return skew_join(
        house_numbers.filter("known_postcode IS NULL"),
        best_predictions,
        _HOUSE_KEY,
        "left",
    )


def _build_neighbour_predictions(house_numbers: DataFrame) -> DataFrame:
    """Return a candidate postcode (``proposal``) per house and predictor.

    ``hits`` and ``trials`` measure the predictor's accuracy against known postcodes.
    """
    known_count = "IF(known_postcode IS NULL, 0, count)"
    houses = checkpoint(
        house_numbers.groupBy(*_HOUSE_KEY, "known_postcode")
        .count()
        .groupBy(*_HOUSE_KEY)
        .agg(
            F.expr(
                f"max(struct({known_count} AS votes, known_postcode)).known_postcode AS postcode"
            ),
            F.expr(f"max({known_count}) AS agreeing"),
            F.expr(f"sum({known_count}) AS known"),
            F.expr("bool_or(known_postcode IS NULL) AS wanted"),
        )
    )
    house_struct = "struct(huisnummer, postcode)"

    def build_neighbour_exprs(direction: str) -> dict[str, str]:
        template = f"IF(postcode IS NOT NULL AND pmod(huisnummer, 2) = {{}}, {house_struct}, NULL)"
        return {
            f"{direction}_even": template.format(0),
            f"{direction}_odd": template.format(1),
        }

    houses_with_neighbours = with_neighbours(
        houses,
        ["street_id"],
        ["huisnummer"],
        before=build_neighbour_exprs("below"),
        after=build_neighbour_exprs("above"),
    )
    predictors_expr = (
        f"array({house_struct}, below_even, below_odd, above_even, above_odd)"
    )
    is_same_house = "witness.huisnummer = huisnummer"
    return (
        houses_with_neighbours.selectExpr("*", f"explode({predictors_expr}) AS witness")
        .filter("witness.postcode IS NOT NULL")
        .selectExpr(
            *_HOUSE_KEY,
            "wanted",
            "witness.postcode AS proposal",
            "pmod(witness.huisnummer, 2) != pmod(huisnummer, 2) AS across",
            "ceil(log2(abs(bigint(witness.huisnummer) - huisnummer) + 1)) AS distance",
            # Within a house, one address is the predictor and is evaluated against the others.
            f"IF({is_same_house}, known - 1, least(known, 1)) AS trials",
            f"IF({is_same_house}, agreeing - 1, int(witness.postcode <=> postcode)) AS hits",
        )
    )
