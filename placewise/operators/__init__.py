"""DataFrame-to-DataFrame operators.

Operators build plans and leave execution to the caller.  Two must look at
the data first and run one small job for it: choosing the strategy label's
source (one boolean) and applying fitted scaling (one row per feature).
"""
