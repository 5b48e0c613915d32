"""Jobs for analysing suppliers, products and negotiations on a chemicals marketplace."""

from tallyforge.plans.marketplace.baskets import (
    frequent_substance_sets,
    substance_association_rules,
)
from tallyforge.plans.marketplace.growth import company_registration_curve
from tallyforge.plans.marketplace.membership import supplier_membership_comparison
from tallyforge.plans.marketplace.scores import (
    supplier_density_scores,
    supplier_market_scores,
    supplier_scorecard,
    top_requested_substances,
)

__all__ = [
    "company_registration_curve",
    "frequent_substance_sets",
    "substance_association_rules",
    "supplier_density_scores",
    "supplier_market_scores",
    "supplier_membership_comparison",
    "supplier_scorecard",
    "top_requested_substances",
]
