"""Names and defaults shared by the operators."""

# Processing states in their declared order. The order is the lookup
# priority of point reads: the first state holding a record wins.
SUCCESS = "SUCCESS"
FAILURE_RETRYABLE = "FAILURE_RETRYABLE"
FAILURE_NONRETRYABLE = "FAILURE_NONRETRYABLE"
AWAITING = "AWAITING"
SUBMITTED = "SUBMITTED"
STATES = [SUCCESS, FAILURE_RETRYABLE, FAILURE_NONRETRYABLE, AWAITING, SUBMITTED]
FAILURES = [FAILURE_RETRYABLE, FAILURE_NONRETRYABLE]
TERMINAL = [SUCCESS, FAILURE_RETRYABLE, FAILURE_NONRETRYABLE]

# Job-service statuses that count against a queue's capacity.
ACTIVE_JOB_STATUSES = ["SUBMITTED", "PENDING", "RUNNABLE", "STARTING", "RUNNING"]
# Statuses of a finished job.
FINISHED_JOB_STATUSES = ["FAILED", "SUCCEEDED"]

# Deployment defaults.
DEFAULT_QUEUE = "scene-mask-queue"
DEFAULT_QUEUE_ARN = "arn:aws:batch:xx-north-1:123456789012:job-queue/scene-mask-queue"
DEFAULT_JOB_DEFINITION = "SceneMaskJobDef"
DEFAULT_OUTPUT_BUCKET = "scene-mask-output"
DEFAULT_LEDGER_BUCKET = "scene-ledger-store-41c9"
DEFAULT_THRESHOLD = 10_000
DEFAULT_LEDGER_PREFIX = "logs"
JOB_EVENT_SOURCE = "aws.batch"
# Reason prefix of a job that failed because its host went away.
HOST_LOSS_PREFIX = "Host EC2"
CREATED_EVENT_PREFIX = "ObjectCreated:"

# Auxiliary products whose daily files make a scene ready.
AUX_PRODUCTS = ["VJ104ANC", "VNP04ANC"]
AUX_ROOT = "lasrc_aux/LADS"

# Retry routing.
RETRY = "retry"
DEAD_LETTER = "dead_letter"
RETRYABLE = "RETRYABLE"
NONRETRYABLE = "NONRETRYABLE"

# Fields of a work item in queue messages.
WORK_ITEM_FIELDS = ["granule_id", "source_granule_id", "attempt", "debug_bucket"]

# Listings kept by the daily inventory.
INVENTORY_KEEP_DAYS = 14
