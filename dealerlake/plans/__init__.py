"""The pipeline layers as DataFrame functions: Bronze, Silver, Gold, extraction views, refreshes, audits."""
