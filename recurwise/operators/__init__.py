"""DataFrame -> DataFrame building blocks of the warehouse.

Most operators take ``health``, the exact-typed account-month fact made by
``facts.build_health``; money and percentages stay decimal inside so that
sums are exact and every rounding happens once, half away from zero.  The
``present_*`` helpers cast a result to its published column types.
"""
