"""Values that define the message formats and the alert rule."""

# The four event types a shopping event may carry, spelt exactly as producers send them.
VIEW_PRODUCT = "VIEW_PRODUCT"
ADD_TO_CART = "ADD_TO_CART"
REMOVE_FROM_CART = "REMOVE_FROM_CART"
PURCHASE = "PURCHASE"
EVENT_TYPES = (VIEW_PRODUCT, ADD_TO_CART, REMOVE_FROM_CART, PURCHASE)

# Event types in ascending code-point order, the key order of an encoded count map.
EVENT_TYPES_SORTED = tuple(sorted(EVENT_TYPES))

# A rule whose history_purchase_times reaches this value mutes its channel.
MUTE_HISTORY_LIMIT = 10

# Text form of an event time: yyyy-MM-dd_HH:mm:ss, read as UTC.
EVENT_TIME_PATTERN = "yyyy-MM-dd_HH:mm:ss"

# Largest accepted epoch-millisecond event time: 9999-12-31 23:59:59.999 UTC.
MAX_EVENT_TIME_MS = 253402300799999

# Rejection reasons, in the order they are tested.
MALFORMED_JSON = "malformed_json"
MISSING_FIELD = "missing_field"
UNKNOWN_EVENT_TYPE = "unknown_event_type"
BAD_EVENT_TIME = "bad_event_time"
BAD_INTEGER = "bad_integer"

# Field names of the JSON messages.
EVENT_FIELDS = ("userId", "channel", "eventType", "eventTime", "data")
CONFIG_FIELDS = ("channel", "registerDate", "historyPurchaseTimes", "maxPurchasePathLength")

# Watermark delays: the event stream's bounded delay and the alternative
# monotonic assigner's trailing delay.
DEFAULT_WATERMARK_DELAY = "24 hours"
MONOTONIC_WATERMARK_DELAY_MS = 3500
