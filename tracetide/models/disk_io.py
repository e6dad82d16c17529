"""Imputation of disk I/O time from a record's other metrics, for periods in which it was not recorded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import greatest, lit

from tracetide.functions.numeric import finite, is_finite
from tracetide.models.base import SavedModel, fit_preprocessor, fit_ridge
from tracetide.schema import METRICS


class DiskIoModel(SavedModel):
    """A linear model that trains on the full dataset and stores only its coefficients."""

    INPUTS = tuple(name for name in METRICS if "disk_io" not in name)

    @classmethod
    def fit(cls, usage: DataFrame) -> "DiskIoModel":
        """Fit on the records that have a finite ``mean_disk_io_time``."""
        labelled = usage.filter(is_finite("mean_disk_io_time"))
        preprocessor, features = fit_preprocessor(labelled, cls.INPUTS)
        regression = fit_ridge(
            preprocessor.transform(labelled),
            features,
            finite("mean_disk_io_time"),
            penalty=1e-6,
        )
        return cls(preprocessor, regression)

    def predict(self, usage: DataFrame) -> DataFrame:
        """Add ``predicted_io``, which is finite and non-negative for any input."""
        predicted = greatest("prediction", lit(0.0)).alias("predicted_io")
        return self.stages.transform(usage).select(*usage.columns, predicted)
