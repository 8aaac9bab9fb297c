"""phiscope: face-proportion cohort analytics on Spark.

The package turns a sign-up roster, a photo listing and face-landmark
detections into a measurement table, then explores that table with
descriptive statistics, quantile binning, reproducible splits, regression,
classification, clustering, principal components and model evaluation.

Every operator takes DataFrames and column names and returns DataFrames; only
results whose size is fixed by the model (moments, centres, category levels)
are brought to the Spark driver.

Layout:
    sources    table schemas, CSV/JSON sinks, image listing and header probing
    functions  column expressions: text cleaning, landmark geometry, formatting
    operators  reusable DataFrame operators (stats, binning, splits, models)
    plans      end-to-end jobs that read the tables under a base folder
    streaming  the extraction job as a Structured Streaming upsert
"""

__version__ = "0.1.0"
