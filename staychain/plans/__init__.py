"""The clinical jobs: concept sets, episodes, markers, diagnostics, cohort and reports."""
