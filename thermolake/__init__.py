"""thermolake: a Spark-native warehouse for temperature-sensor telemetry.

Sensors push JSON readings; they are staged in gzip files, parsed, typed and
loaded into a reading table next to a star schema of devices, sites, service
events and makers. Reports, diagnostics and streaming jobs are DataFrame
programs that Catalyst plans and Spark executes at cluster scale.
"""

__version__ = "0.1.0"
