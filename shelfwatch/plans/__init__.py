"""Reports and jobs composed from the operators.

Each public function taking ``(spark, root)`` reads the input tables under
``root`` and returns one lazy DataFrame; keyword arguments override the run
parameters (run time, shop, thresholds, versions).
"""
