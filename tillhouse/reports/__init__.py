"""Business reports over the warehouse, implemented as DataFrame transformations.

Joins match ids exactly. A fact line with no matching dimension row is kept with null attributes, and
nulls form their own group. Window functions run only over aggregates whose size is bounded by the
calendar or by the report itself.
"""
