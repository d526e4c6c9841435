"""A small hand-worked data set whose results were derived by hand from the model rules.

Run date 2024-06-15. Names and values are invented for the tests.
"""

AS_OF = "2024-06-15"

ACCOUNTS = """
acc1,Alder,DevTools,US,2024-01-01,organic,Pro,10,false,true
acc2,Birch,FinTech,DE,2023-12-01,partner,Basic,5,false,true
acc3,Cedar,EdTech,IN,2024-02-01,organic,Pro,20,false,true
acc4,Dogwood,HealthTech,US,2024-02-01,partner,Basic,2,true,false
acc5,Elm,Cybersecurity,US,2024-06-01,organic,Enterprise,50,false,false
"""

SUBSCRIPTIONS = """
sub1,acc1,2024-01-10,,Pro,10,100,1200,false,false,false,false,monthly,true
sub2,acc1,2024-03-05,2024-05-20,Enterprise,2,50,600,false,true,false,true,monthly,false
sub3,acc2,2024-01-31,2024-03-01,Basic,5,200,2400,false,false,true,true,annual,false
sub4,acc2,2024-05-01,,Enterprise,5,80,960,false,false,false,false,monthly,true
sub5,acc3,2024-02-14,2024-04-30,Pro,20,300,3600,false,false,false,true,annual,false
sub6,acc4,2024-02-01,,Basic,2,40,480,true,false,false,false,monthly,false
sub7,acc4,2024-03-03,2024-03-28,Basic,2,60,720,false,false,false,false,monthly,false
sub8,acc2,2024-01-01,,Pro,1,0,0,false,false,false,false,monthly,true
"""

CHURN_EVENTS = """
chn1,acc2,2024-03-01,pricing,10.00,false,true,false,too expensive
chn2,acc2,2024-03-09,budget,5.50,false,false,,
chn3,acc3,2024-04-30,support,0,false,false,true,
chn4,acc1,2024-05-20,pricing,0,true,false,false,
"""

FEATURE_USAGE = """
use1,sub1,2024-01-15,feature_1,10,60,5,false
use1,sub1,2024-02-15,feature_1,60,90,0,true
use2,sub3,2024-03-02,feature_2,10,100,3,false
use3,sub5,2024-02-20,feature_3,150,600,0,false
use4,sub9,2024-02-21,feature_1,5,30,0,false
"""

SUPPORT_TICKETS = """
tkt1,acc2,2024-03-03T09:00:00,2024-03-04T09:00:00,24,urgent,5,2,true
tkt2,acc2,2024-03-05T09:00:00,2024-03-08T09:00:00,72,low,90,,false
tkt3,acc1,2024-03-10T09:00:00,2024-03-10T13:00:00,4,medium,15,5,false
tkt4,acc3,2024-03-11T09:00:00,,,high,30,,false
"""

WATERFALL = [
    ("2024-01-01", "new", 2, "300.00"),
    ("2024-02-01", "new", 1, "300.00"),
    ("2024-03-01", "churn", 1, "-200.00"),
    ("2024-03-01", "expansion", 1, "50.00"),
    ("2024-04-01", "contraction", 1, "-300.00"),
    ("2024-05-01", "churn", 1, "-50.00"),
    ("2024-05-01", "reactivation", 1, "80.00"),
]

SUMMARY = [
    ("2024-01-01", 2, None, "300.00", "300.00", None, None),
    ("2024-02-01", 3, "300.00", "300.00", "600.00", 100.00, 0.00),
    ("2024-03-01", 2, "600.00", "-150.00", "450.00", -25.00, 33.33),
    ("2024-04-01", 1, "450.00", "-300.00", "150.00", -66.67, 0.00),
    ("2024-05-01", 2, "150.00", "30.00", "180.00", 20.00, 33.33),
]

DIMENSION = [
    ("acc1", 2, 1, "150.00", "Pro", 1, "pricing", 140),
    ("acc2", 3, 2, "280.00", "Pro", 2, "budget, pricing", 99),
    ("acc3", 1, 0, "300.00", None, 1, "support", 89),
    ("acc4", 2, 0, "100.00", None, None, None, 135),
    ("acc5", None, None, None, None, None, None, 14),
]

SCORECARD = [
    ("acc1", "2024-02-01", 1, 0, 0.80, "healthy"),
    ("acc1", "2024-03-01", 0, 1, 0.53, "at_risk"),
    ("acc2", "2024-03-01", 1, 2, 0.21, "critical"),
    ("acc3", "2024-02-01", 1, 0, 1.25, "healthy"),
    ("acc3", "2024-03-01", 0, 1, 0.75, "healthy"),
]

HEALTH_SUMMARY = [
    ("2024-02-01", 2, 100.00, 1.025, 1.025, 0.800, 1.250),
    ("2024-03-01", 3, 33.33, 0.497, 0.530, 0.210, 0.750),
]
