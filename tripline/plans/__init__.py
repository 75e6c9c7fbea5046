"""Multi-step jobs: staging landed files, discovering and auditing datasets, merging saved reports."""
