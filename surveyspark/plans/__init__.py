"""Study plans: each query reads the raw tables of a data folder and returns one DataFrame.

Every query function takes (spark, data_dir) and is lazy unless it has to
write outputs; the operators it composes live in `surveyspark.operators`.
"""
