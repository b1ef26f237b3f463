"""staychain: hospital-stay chains, intensive-care markers and survival cohorts on Spark.

The package turns tables of a common clinical data model (visits, procedures,
drug exposures, measurements, observations, diagnoses, deaths and the concept
vocabulary) into:

* chains of nearby inpatient visits (episodes) per person and site,
* intensive-level-care markers per chain from procedures, intravenous
  vasopressors and monitoring intensity,
* per-site diagnostics and monitoring-rate thresholds,
* a survival-ready cohort with first-day insulin exposure, time-weighted
  glucose, censored 28-day outcomes, demographics and comorbidity flags.

Every job is a lazy DataFrame plan built from Spark's built-in functions.
Subpackages:

``sources``   declared schemas, table loading, file and catalog sinks
``functions`` column expressions shared by the jobs (time arithmetic, banding)
``operators`` general operators: gap chaining, bucketed window joins,
              distributed prefix scans, exact quantiles, time weighting
``plans``     the clinical jobs composed from the operators
``streaming`` Structured Streaming versions of the chain jobs
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
