"""Batch stages from raw CSV to saved price models, and the resumable pipeline that runs them."""
