from tillhouse.cli import main

raise SystemExit(main())
