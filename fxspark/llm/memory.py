"""Utilities for limiting driver and executor memory in long-lived sessions that run many jobs."""

from contextlib import AbstractContextManager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

from fxspark.session import default_settings

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}


def small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit Arrow batches to a few megabytes, unless the session already sets a size.

    Each batch and its result are copied several times, in the Python worker and in JVM off-heap
    memory, where Spark can neither track nor spill them.
    """
    return default_settings(spark, _SMALL_BATCH_CONF)


def trim_jvm(spark: SparkSession) -> bool:
    """Release the driver JVM's unused memory to the operating system.

    A full GC shrinks the heap and lets Spark clean up shuffles and broadcasts from finished jobs.
    The JVM's hundreds of threads also leave freed blocks in malloc arenas, which count against the
    container's memory limit. Returns whether the JVM supports the native heap trim command that
    releases those blocks.
    """
    jvm = spark._jvm
    jvm.java.lang.System.gc()
    arguments = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    # Use reflection: Py4J resolves methods on the concrete class, but only the interface is public.
    interface = jvm.java.lang.Class.forName("javax.management.MBeanServerConnection")
    invoke_method = next(
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    mbean_server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    with suppress(Py4JJavaError):
        invoke_method.invoke(mbean_server, arguments)
        return True
    return False
