"""Jobs that process scraped used-car listings."""

from tallyforge.plans.listings.archive import merge_listing_feeds
from tallyforge.plans.listings.columns import category_encoding, sparse_column_pruning
from tallyforge.plans.listings.details import (
    listing_details_clean,
    listing_feature_leaders,
    top_listings_of_chosen_types,
    top_rated_models,
)
from tallyforge.plans.listings.fields import (
    band_gap_fill,
    car_listings_clean,
    car_mileage_pivot,
    listing_repost_flags,
)
from tallyforge.plans.listings.groups import (
    cluster_agreement_scores,
    kmodes_listing_clusters,
)
from tallyforge.plans.listings.pages import listing_page_extract

__all__ = [
    "band_gap_fill",
    "car_listings_clean",
    "car_mileage_pivot",
    "category_encoding",
    "cluster_agreement_scores",
    "kmodes_listing_clusters",
    "listing_details_clean",
    "listing_feature_leaders",
    "listing_page_extract",
    "listing_repost_flags",
    "merge_listing_feeds",
    "sparse_column_pruning",
    "top_listings_of_chosen_types",
    "top_rated_models",
]
