"""Tuning parameters of the recommender and the analytics jobs.

One frozen dataclass holds every knob; the defaults are the values the jobs
use unless a caller passes its own ``Params``.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Params:
    # candidate pool and blend weights of the hybrid route
    pool_size: int = 200
    als_weight: float = 0.4
    item_cf_weight: float = 0.4
    popularity_weight: float = 0.2
    # blend of customers of the new cohort who have a history
    new_item_cf_weight: float = 0.7
    new_popularity_weight: float = 0.3
    # upsell boost (off by default)
    upsell_enabled: bool = False
    upsell_factor: float = 0.1
    upsell_weight: float = 0.2
    upsell_max_ratio: float = 2.0
    # repurchase timing
    repurchase_enabled: bool = True
    default_cycle_days: float = 30.0
    repurchase_exclusion_ratio: float = 0.5
    repurchase_boost_enabled: bool = True
    repurchase_boost: float = 0.15
    repurchase_full_boost_cycles: float = 2.0
    # re-rank weights
    model_weight: float = 0.60
    popularity_boost_weight: float = 0.15
    recency_weight: float = 0.10
    price_match_weight: float = 0.15
    # price sensitivity
    price_sensitivity_enabled: bool = True
    penalty_start_ratio: float = 1.5
    penalty_full_ratio: float = 3.0
    max_price_penalty: float = 0.3
    default_segment: str = "average"
    # popularity model weights: lines, buyers, units
    pop_lines_weight: float = 0.4
    pop_buyers_weight: float = 0.4
    pop_units_weight: float = 0.2
    # implicit signal
    signal_price_exponent: float = 0.5
    signal_units_exponent: float = 0.5
    signal_min: float = 0.1
    signal_max: float = 5.0
    # item-to-item co-purchase model
    item_cf_top_k: int = 100
    item_cf_min_weight: float = 2.0
    item_cf_min_similarity: float = 0.01
    # implicit ALS
    als_rank: int = 64
    als_iterations: int = 15
    als_reg: float = 0.01
    als_alpha: float = 40.0
    als_seed: int = 42
    # confidence
    confidence_min: float = 0.1
    confidence_max: float = 0.99
    loyal_multiplier: float = 1.0
    new_multiplier: float = 0.5
    anonymous_multiplier: float = 0.3
    unknown_multiplier: float = 0.5
    # requests
    default_n: int = 5
    max_n: int = 20


DEFAULT = Params()
